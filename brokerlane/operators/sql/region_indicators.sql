WITH rows AS (
  SELECT a.lead_id, a.broker_id, a.interaction_number, l.region AS lead_region, b.copies
  FROM assignments a
  LEFT JOIN (SELECT lead_id, any_value(region) AS region, true AS known FROM leads GROUP BY lead_id) l ON l.lead_id = a.lead_id
  LEFT JOIN (SELECT broker_id, count(*) AS copies FROM brokers GROUP BY broker_id) b ON b.broker_id = a.broker_id
  WHERE a.broker_id IS NOT NULL AND (l.known OR contains(a.lead_id, '_R'))
), repeated AS (SELECT rows.*, unnest(range(coalesce(copies, 1))) AS copy FROM rows),
regions AS (SELECT list(DISTINCT lead_region ORDER BY lead_region) FILTER (lead_region IS NOT NULL) AS names FROM rows)
SELECT lead_id, broker_id, interaction_number, lead_region,
       list_transform(names, lambda r: coalesce((r = lead_region)::INT, 0)) AS region_vector
FROM repeated, regions
