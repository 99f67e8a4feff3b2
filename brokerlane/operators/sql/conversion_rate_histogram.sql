-- Twenty equal-width bins of broker conversion rate with a fitted normal density.
WITH v AS (SELECT conversion_rate AS x FROM brokers WHERE conversion_rate IS NOT NULL),
s AS (SELECT min(x) lo, max(x) hi, count(*) n, avg(x) mu, stddev_samp(x) sd FROM v),
g AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 20 AS lower, lo + i * (hi - lo) / 20 AS upper, n, mu, sd, (hi - lo) / 20 AS w
      FROM s, range(1, 21) r(i)),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((x - lo) / ((hi - lo) / 20))::INT + 1, 1), 20) END AS bin, count(*) AS cnt
      FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, g.lower, g.upper, coalesce(c.cnt, 0)::BIGINT AS count,
  exp(-0.5 * pow(((g.lower + g.upper) / 2 - mu) / sd, 2)) / (sd * sqrt(2 * pi())) * n * w AS density
FROM g LEFT JOIN c USING (bin)
