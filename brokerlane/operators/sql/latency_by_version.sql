-- Model-inference latency statistics per model version.
WITH l AS (SELECT * FROM latency WHERE stage = 'model_inference' AND model_version IS NOT NULL),
t AS (SELECT model_version, count(*)::BIGINT AS n, avg(latency_ms) AS m, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
             max(logged_at) AS last_at FROM l GROUP BY 1),
r AS (SELECT model_version, latency_ms, row_number() OVER (PARTITION BY model_version ORDER BY logged_at DESC, event_id DESC) AS rn FROM l),
p AS (SELECT model_version, quantile_cont(latency_ms, 0.5) p50, quantile_cont(latency_ms, 0.95) p95, quantile_cont(latency_ms, 0.99) p99
      FROM r WHERE rn <= 100 GROUP BY 1)
SELECT model_version, n, round_even(m * 100, 0) / 100 AS mean_ms, min_ms, max_ms, round_even(p50 * 100, 0) / 100 AS p50_ms,
       round_even(p95 * 100, 0) / 100 AS p95_ms, round_even(p99 * 100, 0) / 100 AS p99_ms, last_at
FROM t JOIN p USING (model_version)
