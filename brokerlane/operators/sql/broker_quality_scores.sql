-- Min-max scaled quality signals and their rounded mean over non-null values.
WITH s AS (SELECT min(conversion_rate) a0, max(conversion_rate) a1, min(csat_score) b0, max(csat_score) b1,
                  min(skill_level) c0, max(skill_level) c1, min(reliability) d0, max(reliability) d1 FROM brokers),
n AS (
  SELECT broker_id,
    CASE WHEN conversion_rate IS NULL THEN NULL WHEN a1 = a0 THEN 0.5 ELSE (conversion_rate - a0) / (a1 - a0) END AS conversion_rate_norm,
    CASE WHEN csat_score IS NULL THEN NULL WHEN b1 = b0 THEN 0.5 ELSE (csat_score - b0) / (b1 - b0) END AS csat_score_norm,
    CASE WHEN skill_level IS NULL THEN NULL WHEN c1 = c0 THEN 0.5 ELSE (skill_level - c0) / (c1 - c0) END AS skill_level_norm,
    CASE WHEN reliability IS NULL THEN NULL WHEN d1 = d0 THEN 0.5 ELSE (reliability - d0) / (d1 - d0) END AS reliability_norm
  FROM brokers, s
)
SELECT *, round_even(
    (coalesce(conversion_rate_norm, 0) + coalesce(csat_score_norm, 0) + coalesce(skill_level_norm, 0) + coalesce(reliability_norm, 0))
    / nullif((conversion_rate_norm IS NOT NULL)::INT + (csat_score_norm IS NOT NULL)::INT + (skill_level_norm IS NOT NULL)::INT
             + (reliability_norm IS NOT NULL)::INT, 0) * 10000, 0) / 10000 AS quality_score
FROM n
