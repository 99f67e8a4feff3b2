-- Inverse-propensity estimates under a uniform choice among the logged candidates.
WITH r AS (
  SELECT converted, profit, (1.0 / greatest(coalesce(len(json_keys(action_probabilities)), 1), 1)) / propensity_score AS w
  FROM assignments WHERE is_assigned = 1 AND interaction_number = 0 AND propensity_score > 0
)
SELECT count(*)::BIGINT AS rows, avg(converted) AS logged_conversion_rate, sum(w * converted) / count(*) AS ips_conversion_rate,
       sum(w * converted) / sum(w) AS snips_conversion_rate, sum(w * profit) / count(*) AS ips_profit
FROM r
