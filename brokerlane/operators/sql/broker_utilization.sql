-- Assigned-row count, clipped utilization and overload flag per broker row.
WITH c AS (SELECT broker_id, count(*) AS n FROM assignments WHERE is_assigned = 1 GROUP BY broker_id),
j AS (SELECT b.broker_id, b.capacity, coalesce(c.n, 0)::BIGINT AS assignment_count FROM brokers b LEFT JOIN c USING (broker_id))
SELECT broker_id, assignment_count,
  CASE WHEN capacity IS NULL THEN NULL
       WHEN capacity = 0 THEN (CASE WHEN assignment_count > 0 THEN 3.0 END)
       ELSE round_even(least(greatest(assignment_count::DOUBLE / capacity, 0.0), 3.0) * 10000, 0) / 10000 END AS utilization,
  CASE WHEN assignment_count > capacity THEN 1 ELSE 0 END AS is_overloaded
FROM j
