-- ROC AUC (rank form, ties averaged), F1, precision and recall at 0.63 over all exposures.
WITH pos AS (SELECT DISTINCT lead_id, broker_id FROM conversions WHERE converted),
ex AS (
  SELECT e.model_version, CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END AS probability,
         coalesce(CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END, 0.5) AS score,
         CASE WHEN p.lead_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM exposures e LEFT JOIN pos p ON p.lead_id = e.lead_id AND p.broker_id = e.broker_id
),
rk AS (SELECT score, label, rank() OVER (PARTITION BY NULL ORDER BY score) AS r,
                 count(*) OVER (PARTITION BY score) AS tie FROM ex),
auc AS (SELECT count(*) AS n, sum(label) AS P, count(*) - sum(label) AS negs,
               sum(CASE WHEN label = 1 THEN r + (tie - 1) / 2.0 END) AS rsum FROM rk GROUP BY ALL),
auc2 AS (SELECT *, CASE WHEN P > 0 AND negs > 0 THEN (rsum - P * (P + 1) / 2.0) / (P * negs) END AS auc FROM auc),
cm AS (SELECT count(*) FILTER (WHERE score >= 0.63 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.63 AND label = 0) AS fp,
              count(*) FILTER (WHERE score < 0.63 AND label = 1) AS fn FROM ex),
pr AS (SELECT coalesce((tp)::DOUBLE / nullif(tp + fp, 0), 0.0) AS prec, coalesce((tp)::DOUBLE / nullif(tp + fn, 0), 0.0) AS rec FROM cm)
SELECT n::BIGINT AS n, P::BIGINT AS positives, round_even((auc) * 10000, 0) / 10000 AS auc, round_even((coalesce(2 * (prec) * (rec) / nullif((prec) + (rec), 0), 0.0)) * 10000, 0) / 10000 AS f1, round_even((prec) * 10000, 0) / 10000 AS precision, round_even((rec) * 10000, 0) / 10000 AS recall
FROM auc2, pr
