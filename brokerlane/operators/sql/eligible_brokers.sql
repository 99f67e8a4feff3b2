-- Eligible broker counts per lead under the regional rule, restated for DuckDB.
WITH b AS (SELECT * FROM brokers WHERE active),
lr AS (SELECT DISTINCT region AS lead_region FROM leads),
lc AS (
  SELECT lr.lead_region, (SELECT count(*) FROM b WHERE b.region = lr.lead_region) AS local_count FROM lr
),
cand AS (
  SELECT lc.lead_region, b.broker_id FROM lc JOIN b ON b.region = lc.lead_region
  UNION
  SELECT lc.lead_region, b.broker_id
  FROM lc JOIN region_adjacency a ON a.region = lc.lead_region JOIN b ON b.region = a.nearby_region
  WHERE lc.local_count < 5
),
kept AS (
  SELECT DISTINCT c.lead_region, c.broker_id FROM cand c JOIN b USING (broker_id)
  WHERE coalesce(b.current_caseload, 0) <= coalesce(b.capacity, 40)
),
per_region AS (
  SELECT lc.lead_region, lc.local_count,
         (SELECT count(*) FROM kept k WHERE k.lead_region = lc.lead_region) AS kept_n,
         (SELECT count(*) FROM b) AS active_n
  FROM lc
)
SELECT l.lead_id, p.local_count::BIGINT AS local_count,
       (CASE WHEN p.kept_n = 0 THEN p.active_n ELSE p.kept_n END)::BIGINT AS eligible_count,
       p.kept_n = 0 AS fallback
FROM (SELECT DISTINCT lead_id, region FROM leads) l
JOIN per_region p ON p.lead_region IS NOT DISTINCT FROM l.region
