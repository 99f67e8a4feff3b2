-- Mean predicted probability per true label.
WITH pos AS (SELECT DISTINCT lead_id, broker_id FROM conversions WHERE converted),
ex AS (
  SELECT e.model_version, CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END AS probability,
         coalesce(CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END, 0.5) AS score,
         CASE WHEN p.lead_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM exposures e LEFT JOIN pos p ON p.lead_id = e.lead_id AND p.broker_id = e.broker_id
)
SELECT label, count(*)::BIGINT AS n, avg(probability) AS mean_probability FROM ex WHERE probability IS NOT NULL GROUP BY label
