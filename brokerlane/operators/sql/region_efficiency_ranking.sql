-- Mean broker efficiency per region, highest first.
WITH g AS (SELECT region, count(*)::BIGINT AS brokers, avg(efficiency) AS mean_efficiency FROM brokers GROUP BY region)
SELECT *, row_number() OVER (ORDER BY mean_efficiency DESC NULLS LAST, region)::INTEGER AS rank FROM g
