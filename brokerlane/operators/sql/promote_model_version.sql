-- Per-version ROC AUC and whether a challenger strictly beats the champion.
WITH pos AS (SELECT DISTINCT lead_id, broker_id FROM conversions WHERE converted),
ex AS (
  SELECT e.model_version, CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END AS probability,
         coalesce(CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END, 0.5) AS score,
         CASE WHEN p.lead_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM exposures e LEFT JOIN pos p ON p.lead_id = e.lead_id AND p.broker_id = e.broker_id
),
rk AS (SELECT model_version, score, label, rank() OVER (PARTITION BY model_version ORDER BY score) AS r,
                 count(*) OVER (PARTITION BY model_version, score) AS tie FROM ex),
auc AS (SELECT model_version, count(*) AS n, sum(label) AS P, count(*) - sum(label) AS negs,
               sum(CASE WHEN label = 1 THEN r + (tie - 1) / 2.0 END) AS rsum FROM rk GROUP BY ALL),
auc2 AS (SELECT *, CASE WHEN P > 0 AND negs > 0 THEN (rsum - P * (P + 1) / 2.0) / (P * negs) END AS auc FROM auc),
v AS (SELECT model_version, n::BIGINT AS n, round_even((auc) * 10000, 0) / 10000 AS auc FROM auc2),
ch AS (SELECT max(auc) FILTER (WHERE model_version = 'v1.0.10') AS champ FROM v)
SELECT model_version, n, auc, model_version = 'v1.0.10' AS is_champion,
  CASE WHEN model_version = 'v1.0.10' THEN FALSE WHEN champ IS NULL THEN TRUE ELSE coalesce(auc > champ, FALSE) END AS promote
FROM v, ch
