-- Missing count and rate per column of the joined assignment-lead-broker table; the 15 largest.
WITH l AS (SELECT DISTINCT * FROM leads),
h AS (
  SELECT a.*, l.* EXCLUDE (lead_id, region), l.region AS lead_region, b.* EXCLUDE (broker_id, region), b.region AS broker_region
  FROM assignments a LEFT JOIN l ON l.lead_id = a.lead_id LEFT JOIN brokers b ON b.broker_id = a.broker_id
),
wide AS (SELECT count(*) - count(COLUMNS('(.*)')) AS '\1' FROM h),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count,
       round_even(null_count::DOUBLE / (SELECT count(*) FROM h) * 10000, 0) / 10000 AS null_rate
FROM long WHERE null_count > 0
ORDER BY null_count DESC, column_name LIMIT 15
