-- Broker ids used by the assignment log but unknown to the broker table.
SELECT broker_id, count(*)::BIGINT AS assignment_rows
FROM assignments
WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)
GROUP BY broker_id
