-- Date ranges, assignments dated before their lead, and NULL dates.
WITH l AS (SELECT DISTINCT lead_id, lead_date FROM leads)
SELECT (SELECT min(lead_date) FROM leads) AS lead_date_min, (SELECT max(lead_date) FROM leads) AS lead_date_max,
       (SELECT min(assignment_date) FROM assignments) AS assignment_date_min,
       (SELECT max(assignment_date) FROM assignments) AS assignment_date_max,
       (SELECT count(*) FROM assignments a JOIN l USING (lead_id) WHERE a.assignment_date < l.lead_date)::BIGINT
         AS assignments_before_lead,
       ((SELECT count(*) FROM leads WHERE lead_date IS NULL) + (SELECT count(*) FROM assignments WHERE assignment_date IS NULL))::BIGINT
         AS null_dates
