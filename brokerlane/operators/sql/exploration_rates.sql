-- Exploration rate at each lead's arrival position.
WITH l AS (SELECT DISTINCT lead_id, lead_date FROM leads),
r AS (SELECT lead_id, row_number() OVER (ORDER BY lead_date NULLS LAST, lead_id) AS t FROM l)
SELECT lead_id, t::BIGINT AS t, greatest(0.05, 0.15 * exp(-0.01 * t)) AS epsilon FROM r
