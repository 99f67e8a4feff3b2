-- Box-plot statistics of CSAT per region.
WITH v AS (SELECT region, csat_score AS x FROM brokers WHERE csat_score IS NOT NULL),
q AS (SELECT region, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) median, quantile_cont(x, 0.75) q3 FROM v GROUP BY region)
SELECT q.region, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v USING (region) GROUP BY ALL
