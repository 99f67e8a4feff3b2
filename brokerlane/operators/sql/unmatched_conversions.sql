-- Conversion reports whose pair was never exposed.
SELECT c.* FROM conversions c
WHERE NOT EXISTS (SELECT 1 FROM exposures e WHERE e.lead_id = c.lead_id AND e.broker_id = c.broker_id)
