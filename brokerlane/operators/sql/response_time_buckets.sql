-- Right-closed response-time bands with ordinal, and log response time.
SELECT lead_id, broker_id, interaction_number,
  CASE WHEN response_time_hours IS NULL THEN NULL WHEN response_time_hours <= 2 THEN '<2h'
       WHEN response_time_hours <= 6 THEN '2-6h' WHEN response_time_hours <= 12 THEN '6-12h'
       WHEN response_time_hours <= 24 THEN '12-24h' WHEN response_time_hours <= 48 THEN '24-48h' ELSE '>48h' END
    AS response_time_bucket,
  CASE WHEN response_time_hours IS NULL THEN -1 WHEN response_time_hours <= 2 THEN 0 WHEN response_time_hours <= 6 THEN 1
       WHEN response_time_hours <= 12 THEN 2 WHEN response_time_hours <= 24 THEN 3 WHEN response_time_hours <= 48 THEN 4
       ELSE 5 END AS response_time_bucket_ord,
  ln(1 + CASE WHEN response_time_hours < 0 THEN 0 ELSE response_time_hours END) AS log_response_time_hours
FROM assignments
