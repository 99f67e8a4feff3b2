-- Net margin and expected return on cost of each training row.
WITH rl AS (
  SELECT DISTINCT * FROM leads
  UNION ALL
  SELECT r.lead_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT DISTINCT lead_id FROM assignments WHERE contains(lead_id, '_R')) r
  WHERE r.lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
),
rb AS (
  SELECT * FROM brokers
  UNION ALL
  SELECT o.broker_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, TRUE, TRUE
  FROM (SELECT DISTINCT broker_id FROM assignments
        WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)) o
),
cnt AS (SELECT broker_id, count(*) AS n FROM assignments WHERE is_assigned = 1 GROUP BY broker_id),
ub AS (
  SELECT rb.*, coalesce(cnt.n, 0)::BIGINT AS assignment_count,
    CASE WHEN rb.capacity IS NULL THEN NULL
         WHEN rb.capacity = 0 THEN (CASE WHEN coalesce(cnt.n, 0) > 0 THEN 3.0 END)
         ELSE round_even(least(greatest(coalesce(cnt.n, 0)::DOUBLE / rb.capacity, 0.0), 3.0) * 10000, 0) / 10000 END
      AS utilization
  FROM rb LEFT JOIN cnt USING (broker_id)
),
ca AS (
  SELECT a.* FROM assignments a
  WHERE a.broker_id IS NOT NULL
    AND (contains(a.lead_id, '_R') OR a.lead_id IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL))
),
tt AS (SELECT ca.*, rl.* EXCLUDE (lead_id, region), rl.region AS lead_region,
       ub.* EXCLUDE (broker_id, region), ub.region AS broker_region
FROM ca JOIN rl ON rl.lead_id = ca.lead_id JOIN ub ON ub.broker_id = ca.broker_id),
x AS (SELECT 1)
SELECT lead_id, broker_id, interaction_number,
  coalesce(CASE WHEN revenue > 0 THEN round_even(((revenue - cost) / revenue) * 10000, 0) / 10000 END, 0.0) AS net_margin,
  coalesce(CASE WHEN cost <> 0 THEN round_even(((quote_value * commission_rate - cost) / cost) * 10000, 0) / 10000 END, 0.0) AS expected_roi
FROM tt
