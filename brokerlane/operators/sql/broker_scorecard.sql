-- Per broker activity, outcomes, utilization and churn risk.
WITH a AS (
  SELECT broker_id, count(*) AS attempts, sum(responded) AS responded, sum(converted) AS conversions, sum(revenue) AS revenue,
         sum(profit) AS profit, avg(response_time_hours) AS mean_response_hours
  FROM assignments WHERE is_assigned = 1 AND broker_id IS NOT NULL GROUP BY broker_id
),
cnt AS (SELECT broker_id, count(*) AS n FROM assignments WHERE is_assigned = 1 GROUP BY broker_id),
k AS (
  SELECT b.broker_id,
    CASE WHEN b.capacity IS NULL THEN NULL WHEN b.capacity = 0 THEN (CASE WHEN coalesce(cnt.n, 0) > 0 THEN 3.0 END)
         ELSE round_even(least(greatest(coalesce(cnt.n, 0)::DOUBLE / b.capacity, 0.0), 3.0) * 10000, 0) / 10000 END AS utilization,
    CASE WHEN b.active THEN 0.001 + (CASE WHEN b.skill_level < 0.30 THEN 0.020 ELSE 0 END)
      + (CASE WHEN b.current_caseload > 1.2 * b.capacity THEN 0.010 ELSE 0 END)
      + (CASE WHEN b.years_experience > 30 THEN 0.005 ELSE 0 END) + (CASE WHEN b.burnout_risk > 0.6 THEN 0.015 ELSE 0 END) END AS churn_risk
  FROM brokers b LEFT JOIN cnt USING (broker_id)
)
SELECT coalesce(k.broker_id, a.broker_id) AS broker_id, k.broker_id IS NOT NULL AS known, coalesce(a.attempts, 0)::BIGINT AS attempts,
  a.responded::BIGINT AS responded, a.conversions::BIGINT AS conversions,
  a.responded::DOUBLE / nullif(a.attempts, 0) AS response_rate, a.conversions::DOUBLE / nullif(a.attempts, 0) AS conversion_rate,
  a.revenue, a.profit, a.mean_response_hours, k.utilization, k.churn_risk
FROM k FULL JOIN a ON k.broker_id = a.broker_id
