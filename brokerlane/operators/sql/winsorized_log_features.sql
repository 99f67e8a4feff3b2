-- Log values capped at interpolated p01/p99 over all training rows.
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
g AS (
  SELECT lead_id, broker_id, interaction_number,
    ln(1 + CASE WHEN conversion_delay_days < 0 THEN 0 ELSE conversion_delay_days END) AS a,
    ln(1 + CASE WHEN response_time_hours < 0 THEN 0 ELSE response_time_hours END) AS b,
    ln(1 + CASE WHEN quote_value < 0 THEN 0 ELSE quote_value END) AS c,
    ln(1 + CASE WHEN patience_hours < 0 THEN 0 ELSE patience_hours END) AS d, profit AS e
  FROM tt),
q AS (SELECT quantile_cont(a, 0.01) a0, quantile_cont(a, 0.99) a1, quantile_cont(b, 0.01) b0, quantile_cont(b, 0.99) b1,
             quantile_cont(c, 0.01) c0, quantile_cont(c, 0.99) c1, quantile_cont(d, 0.01) d0, quantile_cont(d, 0.99) d1,
             quantile_cont(e, 0.01) e0, quantile_cont(e, 0.99) e1 FROM g)
SELECT lead_id, broker_id, interaction_number,
  CASE WHEN a < a0 THEN a0 WHEN a > a1 THEN a1 ELSE a END AS log_conversion_delay_days,
  CASE WHEN b < b0 THEN b0 WHEN b > b1 THEN b1 ELSE b END AS log_response_time_hours,
  CASE WHEN c < c0 THEN c0 WHEN c > c1 THEN c1 ELSE c END AS log_quote_value,
  CASE WHEN d < d0 THEN d0 WHEN d > d1 THEN d1 ELSE d END AS log_patience_hours,
  CASE WHEN e < e0 THEN e0 WHEN e > e1 THEN e1 ELSE e END AS profit
FROM g, q
