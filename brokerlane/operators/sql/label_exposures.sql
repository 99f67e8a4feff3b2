-- Exposures labelled by the reports that belong to them within 30 days; NULL while the outcome is open.
WITH owner AS (
    SELECT c.event_id, any_value(c.converted_at) AS converted_at, arg_max(e.event_id, (e.assigned_at, e.event_id)) AS exposure
    FROM conversions c JOIN exposures e ON e.lead_id = c.lead_id AND e.broker_id = c.broker_id AND e.assigned_at <= c.converted_at
    WHERE c.converted GROUP BY c.event_id),
hit AS (SELECT DISTINCT exposure FROM owner JOIN exposures e ON e.event_id = exposure WHERE converted_at <= e.assigned_at + INTERVAL 720 HOUR),
latest AS (SELECT greatest((SELECT max(assigned_at) FROM exposures), (SELECT max(converted_at) FROM conversions)) AS at),
lead AS (SELECT DISTINCT lead_id, quote_value, insurance_type, region FROM leads)
SELECT e.event_id, e.lead_id, e.broker_id, e.model_version, e.assigned_at,
       CASE WHEN exposure IS NOT NULL THEN 1 WHEN e.assigned_at + INTERVAL 720 HOUR > latest.at THEN NULL ELSE 0 END::INT AS label,
       l.quote_value, l.insurance_type, l.region AS lead_region, b.region AS broker_region
FROM exposures e CROSS JOIN latest LEFT JOIN hit ON exposure = e.event_id
LEFT JOIN lead l ON l.lead_id = e.lead_id LEFT JOIN brokers b ON b.broker_id = e.broker_id
