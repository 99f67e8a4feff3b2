-- Each stage's rounded mean as a percentage of the total request's.
WITH t AS (SELECT stage, count(*)::BIGINT AS n, round_even(avg(latency_ms) * 100, 0) / 100 AS mean_ms FROM latency GROUP BY stage),
r AS (SELECT stage, latency_ms, row_number() OVER (PARTITION BY stage ORDER BY logged_at DESC, event_id DESC) AS rn FROM latency),
p AS (SELECT stage, round_even(quantile_cont(latency_ms, 0.95) * 100, 0) / 100 AS p95_ms,
             round_even(quantile_cont(latency_ms, 0.99) * 100, 0) / 100 AS p99_ms FROM r WHERE rn <= 100 GROUP BY stage),
s AS (SELECT * FROM t JOIN p USING (stage)),
tot AS (SELECT * FROM s WHERE stage = 'total_request')
SELECT s.stage, round_even(s.mean_ms / tot.mean_ms * 100 * 10, 0) / 10 AS percent, tot.n AS total_n, tot.mean_ms AS total_mean_ms,
       tot.p95_ms AS total_p95_ms, tot.p99_ms AS total_p99_ms
FROM s, tot WHERE s.stage <> 'total_request' AND s.mean_ms <> 0 AND tot.mean_ms <> 0
