-- Predicted against observed conversion per model version and ten equal-width score bins, with the calibration error.
WITH pos AS (SELECT DISTINCT lead_id, broker_id FROM conversions WHERE converted),
ex AS (
  SELECT e.model_version,
         coalesce(CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END, 0.5) AS score,
         CASE WHEN p.lead_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM exposures e LEFT JOIN pos p ON p.lead_id = e.lead_id AND p.broker_id = e.broker_id
),
b AS (
  SELECT model_version, label, score, least(greatest(floor(score * 10)::INTEGER, 0), 9) AS bin FROM ex
),
per_bin AS (
  SELECT model_version, bin, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives, avg(score) AS pred,
         sum(label) / count(*) AS obs
  FROM b GROUP BY model_version, bin
)
SELECT model_version, bin, bin / 10.0::DOUBLE AS bin_low, (bin + 1) / 10.0::DOUBLE AS bin_high, n, positives,
       round_even(pred * 10000, 0) / 10000 AS mean_predicted, round_even(obs * 10000, 0) / 10000 AS observed_rate, round_even((obs - pred) * 10000, 0) / 10000 AS gap,
       round_even(sum(n * abs(obs - pred)) OVER (PARTITION BY model_version) / sum(n) OVER (PARTITION BY model_version) * 10000, 0) / 10000 AS ece
FROM per_bin
