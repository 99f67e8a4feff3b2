-- Precision, recall and F1 at thresholds 0.05..0.89 and the lowest best threshold.
WITH pos AS (SELECT DISTINCT lead_id, broker_id FROM conversions WHERE converted),
ex AS (
  SELECT e.model_version, CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END AS probability,
         coalesce(CASE WHEN isnan(e.predicted_probability) THEN NULL ELSE e.predicted_probability END, 0.5) AS score,
         CASE WHEN p.lead_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM exposures e LEFT JOIN pos p ON p.lead_id = e.lead_id AND p.broker_id = e.broker_id
),
th AS (SELECT i, i / 100.0 AS threshold FROM range(5, 90) r(i)),
sw AS (
  SELECT th.i, th.threshold, count(ex.score) FILTER (WHERE ex.label = 1) AS tp, count(ex.score) AS pred,
         (SELECT sum(label) FROM ex) AS P
  FROM th LEFT JOIN ex ON ex.score >= th.threshold GROUP BY ALL
),
sw2 AS (SELECT *, coalesce((tp)::DOUBLE / nullif(pred, 0), 0.0) AS precision, coalesce((tp)::DOUBLE / nullif(P, 0), 0.0) AS recall FROM sw),
sw3 AS (SELECT *, coalesce(2 * (precision) * (recall) / nullif((precision) + (recall), 0), 0.0) AS f1 FROM sw2),
best AS (SELECT CASE WHEN max(f1) > 0 THEN min(i) FILTER (WHERE f1 = (SELECT max(f1) FROM sw3)) ELSE 50 END AS bi FROM sw3)
SELECT threshold, precision, recall, f1, i = bi AS best FROM sw3, best
