-- Assignment rows whose lead and broker are in the repaired dimensions.
SELECT a.* FROM assignments a
WHERE a.broker_id IS NOT NULL
  AND (contains(a.lead_id, '_R') OR a.lead_id IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL))
