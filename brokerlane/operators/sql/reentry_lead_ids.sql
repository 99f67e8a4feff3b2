-- Returning-lead ids of the assignment log and their parent ids.
SELECT DISTINCT lead_id, regexp_replace(lead_id, '_R[0-9]+$', '') AS parent_lead_id
FROM assignments
WHERE contains(lead_id, '_R')
