-- Exact ROC AUC and average precision per model version.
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
g AS (SELECT model_version, score, sum(label) AS pos, count(*) AS cnt FROM ex GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS cum_pos,
             sum(cnt) OVER (PARTITION BY model_version ORDER BY score DESC) AS cum_cnt FROM g),
ap AS (SELECT model_version, CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / cum_cnt) / sum(pos) END AS average_precision
       FROM c GROUP BY model_version)
SELECT model_version, auc, average_precision FROM auc2 JOIN ap USING (model_version)
