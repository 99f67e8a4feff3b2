-- Per-period churn probability of each active broker.
SELECT broker_id, 0.001 + (CASE WHEN skill_level < 0.30 THEN 0.020 ELSE 0 END)
  + (CASE WHEN current_caseload > 1.2 * capacity THEN 0.010 ELSE 0 END)
  + (CASE WHEN years_experience > 30 THEN 0.005 ELSE 0 END) + (CASE WHEN burnout_risk > 0.6 THEN 0.015 ELSE 0 END) AS churn_risk
FROM brokers WHERE active
