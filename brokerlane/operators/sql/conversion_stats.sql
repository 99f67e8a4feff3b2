-- Outcome statistics of assigned attempts and the latest logged exploration rate.
WITH a AS (SELECT * FROM assignments WHERE is_assigned = 1)
SELECT count(*)::BIGINT AS n, coalesce(sum(converted), 0)::BIGINT AS conversions,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(converted), 0)::DOUBLE / count(*) END AS conversion_rate,
  coalesce(sum(censored), 0)::BIGINT AS censored, sum(profit) AS total_profit, avg(profit) AS mean_profit,
  avg(propensity_score) AS mean_propensity, min(propensity_score) AS min_propensity, max(propensity_score) AS max_propensity,
  (SELECT exploration_rate_at_time FROM a WHERE assignment_date IS NOT NULL
   ORDER BY assignment_date DESC, lead_id DESC, broker_id DESC, interaction_number DESC LIMIT 1) AS last_exploration_rate
FROM a
