-- Every assignment row with lead and broker attributes; unmatched sides are NULL.
WITH l AS (SELECT DISTINCT * FROM leads)
SELECT a.*, l.* EXCLUDE (lead_id, region), l.region AS lead_region, b.* EXCLUDE (broker_id, region), b.region AS broker_region
FROM assignments a LEFT JOIN l ON l.lead_id = a.lead_id LEFT JOIN brokers b ON b.broker_id = a.broker_id
