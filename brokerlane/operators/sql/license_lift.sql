-- Conversion of licensed brokers vs all others (unknown brokers included).
WITH r AS (SELECT a.converted, coalesce(b.ribo_licensed, FALSE) AS lic FROM assignments a LEFT JOIN brokers b USING (broker_id) WHERE a.is_assigned = 1)
SELECT avg(converted) FILTER (WHERE lic) AS licensed_rate, avg(converted) FILTER (WHERE NOT lic) AS other_rate,
       (avg(converted) FILTER (WHERE lic) - avg(converted) FILTER (WHERE NOT lic)) * 100 AS gap_points
FROM r
