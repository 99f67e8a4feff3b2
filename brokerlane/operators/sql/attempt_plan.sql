-- Planned contact attempts per lead with the position bias of each.
WITH l AS (SELECT DISTINCT lead_id, patience_hours FROM leads WHERE patience_hours IS NOT NULL)
SELECT lead_id, i::INTEGER AS interaction_number, exp(-0.3 * i) AS position_bias
FROM l, range(0, least(3, floor(patience_hours / 24)::BIGINT + 1)) r(i)
