-- Interpolated p01/p99 of key numeric columns and the counts strictly outside them.
WITH long AS (
  SELECT 'leads.quote_value' AS column_name, quote_value AS v FROM leads
  UNION ALL SELECT 'leads.patience_hours', patience_hours FROM leads
  UNION ALL SELECT 'assignments.response_time_hours', response_time_hours FROM assignments
  UNION ALL SELECT 'assignments.conversion_delay_days', conversion_delay_days FROM assignments
  UNION ALL SELECT 'assignments.profit', profit FROM assignments
),
q AS (SELECT column_name, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.99) AS p99 FROM long GROUP BY column_name)
SELECT q.column_name, q.p01, q.p99,
  count(*) FILTER (WHERE l.v < q.p01)::BIGINT AS below, count(*) FILTER (WHERE l.v > q.p99)::BIGINT AS above
FROM q JOIN long l USING (column_name) GROUP BY ALL
