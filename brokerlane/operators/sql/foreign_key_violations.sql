-- Fact rows whose id is NULL or unknown to the raw parent table.
WITH v AS (
  SELECT 'assignments' AS child_table, 'lead_id' AS child_column, 'leads' AS parent_table, lead_id AS id FROM assignments
  WHERE lead_id IS NULL OR lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'assignments', 'broker_id', 'brokers', broker_id FROM assignments
  WHERE broker_id IS NULL OR broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)
  UNION ALL SELECT 'counterfactual', 'lead_id', 'leads', lead_id FROM counterfactual
  WHERE lead_id IS NULL OR lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'counterfactual', 'broker_id', 'brokers', broker_id FROM counterfactual
  WHERE broker_id IS NULL OR broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)
),
keys AS (
  SELECT * FROM (VALUES ('assignments', 'lead_id', 'leads'), ('assignments', 'broker_id', 'brokers'),
                        ('counterfactual', 'lead_id', 'leads'), ('counterfactual', 'broker_id', 'brokers'))
    t(child_table, child_column, parent_table)
)
SELECT k.child_table, k.child_column, k.parent_table,
       count(v.child_table)::BIGINT AS violating_rows, count(DISTINCT v.id)::BIGINT AS distinct_ids
FROM keys k LEFT JOIN v USING (child_table, child_column, parent_table)
GROUP BY ALL
