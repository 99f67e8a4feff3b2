-- Size and mix of the broker population.
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE is_new_broker)::BIGINT AS new_brokers,
  count(*) FILTER (WHERE ribo_licensed)::BIGINT AS licensed, count(*) FILTER (WHERE current_caseload > capacity)::BIGINT AS overloaded,
  min(commission_rate) AS min_commission, max(commission_rate) AS max_commission, min(efficiency) AS min_efficiency, max(efficiency) AS max_efficiency
FROM brokers
