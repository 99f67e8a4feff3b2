-- Per class and averaged precision, recall, F1 and support at the tuned threshold and at 0.5.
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
best AS (SELECT CASE WHEN max(f1) > 0 THEN min(i) FILTER (WHERE f1 = (SELECT max(f1) FROM sw3)) ELSE 50 END AS bi FROM sw3),
ts AS (SELECT DISTINCT t FROM (SELECT bi / 100.0 AS t FROM best UNION ALL SELECT 0.5)),
cm AS (
  SELECT ts.t AS threshold,
    count(*) FILTER (WHERE score >= ts.t AND label = 1) AS tp, count(*) FILTER (WHERE score >= ts.t AND label = 0) AS fp,
    count(*) FILTER (WHERE score < ts.t AND label = 1) AS fn, count(*) FILTER (WHERE score < ts.t AND label = 0) AS tn
  FROM ts, ex GROUP BY ts.t
),
m AS (
  SELECT threshold, tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS total,
    coalesce((tp)::DOUBLE / nullif(tp + fp, 0), 0.0) AS p1, coalesce((tp)::DOUBLE / nullif(tp + fn, 0), 0.0) AS r1, coalesce((tn)::DOUBLE / nullif(tn + fn, 0), 0.0) AS p0, coalesce((tn)::DOUBLE / nullif(tn + fp, 0), 0.0) AS r0,
    coalesce((tp + tn)::DOUBLE / nullif(tp + fn + tn + fp, 0), 0.0) AS acc
  FROM cm
),
m2 AS (SELECT *, coalesce(2 * (p1) * (r1) / nullif((p1) + (r1), 0), 0.0) AS f1_1, coalesce(2 * (p0) * (r0) / nullif((p0) + (r0), 0), 0.0) AS f1_0 FROM m)
SELECT threshold, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM m2
UNION ALL SELECT threshold, '1', p1, r1, f1_1, s1 FROM m2
UNION ALL SELECT threshold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM m2
UNION ALL SELECT threshold, 'weighted avg', coalesce((p0 * s0 + p1 * s1)::DOUBLE / nullif(total, 0), 0.0), coalesce((r0 * s0 + r1 * s1)::DOUBLE / nullif(total, 0), 0.0),
                 coalesce((f1_0 * s0 + f1_1 * s1)::DOUBLE / nullif(total, 0), 0.0), total FROM m2
UNION ALL SELECT threshold, 'accuracy', acc, acc, acc, total FROM m2
