-- Count, mean, sample std, min, exact quartiles and max of each numeric broker column.
WITH long AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c IN ('expertise_auto', 'expertise_home', 'expertise_commercial', 'expertise_bundle',
      'ribo_license_years', 'conversion_rate', 'csat_score', 'current_caseload', 'capacity', 'avg_response_time', 'skill_level',
      'learning_rate', 'burnout_risk', 'reliability', 'commission_rate', 'cost_per_lead', 'efficiency', 'years_experience'))::DOUBLE
    FROM brokers)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
