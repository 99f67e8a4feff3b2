-- Per stage totals over all rows and interpolated percentiles over the latest 100 rows.
WITH t AS (SELECT stage, count(*)::BIGINT AS n, avg(latency_ms) AS m, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
                  max(logged_at) AS last_at FROM latency GROUP BY stage),
r AS (SELECT stage, latency_ms, row_number() OVER (PARTITION BY stage ORDER BY logged_at DESC, event_id DESC) AS rn FROM latency),
p AS (SELECT stage, quantile_cont(latency_ms, 0.5) p50, quantile_cont(latency_ms, 0.95) p95, quantile_cont(latency_ms, 0.99) p99
      FROM r WHERE rn <= 100 GROUP BY stage)
SELECT stage, n, round_even(m * 100, 0) / 100 AS mean_ms, min_ms, max_ms, round_even(p50 * 100, 0) / 100 AS p50_ms,
       round_even(p95 * 100, 0) / 100 AS p95_ms, round_even(p99 * 100, 0) / 100 AS p99_ms, last_at
FROM t JOIN p USING (stage)
