-- First journey vs return journey of each returning lead.
SELECT original_lead_id,
  count(*) FILTER (WHERE lead_id = original_lead_id)::BIGINT AS first_attempts,
  coalesce(sum(converted) FILTER (WHERE lead_id = original_lead_id), 0)::BIGINT AS first_conversions,
  count(*) FILTER (WHERE lead_id <> original_lead_id)::BIGINT AS return_attempts,
  coalesce(sum(converted) FILTER (WHERE lead_id <> original_lead_id), 0)::BIGINT AS return_conversions,
  min(assignment_date) FILTER (WHERE lead_id = original_lead_id) AS first_date,
  min(assignment_date) FILTER (WHERE lead_id <> original_lead_id) AS return_date
FROM assignments WHERE is_assigned = 1 AND original_lead_id IS NOT NULL
GROUP BY original_lead_id HAVING count(*) FILTER (WHERE lead_id <> original_lead_id) > 0
