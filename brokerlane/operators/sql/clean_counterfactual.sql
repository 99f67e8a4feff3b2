-- Counterfactual rows whose lead and broker are in the repaired dimensions.
WITH rl AS (SELECT lead_id FROM leads UNION SELECT lead_id FROM assignments WHERE contains(lead_id, '_R')),
rb AS (SELECT broker_id FROM brokers UNION SELECT broker_id FROM assignments WHERE broker_id IS NOT NULL)
SELECT c.* FROM counterfactual c
WHERE c.lead_id IN (SELECT lead_id FROM rl WHERE lead_id IS NOT NULL)
  AND c.broker_id IN (SELECT broker_id FROM rb WHERE broker_id IS NOT NULL)
