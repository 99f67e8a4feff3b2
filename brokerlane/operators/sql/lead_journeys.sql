WITH a AS (SELECT DISTINCT * FROM assignments WHERE is_assigned = 1)
SELECT original_lead_id, count(*) AS attempts, count(DISTINCT broker_id) AS brokers,
       coalesce(bool_or(lead_id <> original_lead_id), false) AS returned,
       sum(coalesce(responded, 0))::BIGINT AS responses, sum(coalesce(converted, 0))::BIGINT AS conversions,
       sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit, min(assignment_date) AS first_attempt,
       min(CASE WHEN converted = 1 THEN epoch_us(assignment_date) / 86400e6 + conversion_delay_days END)
         - min(epoch_us(assignment_date)) / 86400e6 AS days_to_conversion,
       CASE WHEN max(converted) = 1 THEN 'converted' WHEN max(censored) = 1 THEN 'censored'
            WHEN max(responded) = 1 THEN 'responded' ELSE 'silent' END AS outcome
FROM a GROUP BY original_lead_id
