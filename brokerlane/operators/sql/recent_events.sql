-- The 100 latest exposure rows with the total row count.
SELECT (row_number() OVER (ORDER BY assigned_at DESC, event_id DESC))::INTEGER AS position, *,
       (SELECT count(*) FROM exposures)::BIGINT AS total
FROM exposures ORDER BY assigned_at DESC, event_id DESC LIMIT 100
