-- Surplus rows and duplicated keys under each table's natural key.
WITH k AS (
  SELECT 'leads' AS table_name, 'lead_id' AS key_columns, count(*) AS c FROM leads GROUP BY lead_id
  UNION ALL SELECT 'brokers', 'broker_id', count(*) FROM brokers GROUP BY broker_id
  UNION ALL SELECT 'assignments', 'lead_id,broker_id,interaction_number', count(*) FROM assignments
    GROUP BY lead_id, broker_id, interaction_number
  UNION ALL SELECT 'counterfactual', 'lead_id,broker_id', count(*) FROM counterfactual GROUP BY lead_id, broker_id
)
SELECT table_name, key_columns, (sum(c) - count(*))::BIGINT AS surplus_rows, count(*) FILTER (WHERE c > 1)::BIGINT AS duplicated_keys
FROM k GROUP BY table_name, key_columns
