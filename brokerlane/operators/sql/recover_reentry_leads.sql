-- Lead table with original_lead_id, plus an attribute-less row per returning id missing from it.
SELECT lead_id, lead_id AS original_lead_id, * EXCLUDE (lead_id) FROM leads
UNION ALL
SELECT r.lead_id, regexp_replace(r.lead_id, '_R[0-9]+$', ''), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT lead_id FROM assignments WHERE contains(lead_id, '_R')) r
WHERE r.lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
