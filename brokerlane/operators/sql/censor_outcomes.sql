-- Conversions later than the 30-day window become censored non-conversions.
SELECT lead_id, broker_id, interaction_number,
  CASE WHEN late THEN 0 ELSE converted END AS converted, CASE WHEN late THEN 1 ELSE censored END AS censored,
  CASE WHEN late THEN NULL ELSE conversion_delay_days END AS conversion_delay_days,
  CASE WHEN late THEN 0.0 ELSE conversion_value END AS conversion_value, CASE WHEN late THEN 0.0 ELSE revenue END AS revenue,
  cost, CASE WHEN late THEN -cost ELSE profit END AS profit
FROM (SELECT *, coalesce(converted = 1 AND conversion_delay_days > 30, FALSE) AS late FROM assignments)
