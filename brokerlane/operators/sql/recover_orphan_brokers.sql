-- Broker table plus an attribute-less, new and active row per orphan id.
SELECT * FROM brokers
UNION ALL
SELECT o.broker_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, TRUE, TRUE
FROM (SELECT DISTINCT broker_id FROM assignments
      WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)) o
