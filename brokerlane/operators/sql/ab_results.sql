-- Exposures, conversions credited to each pair's latest exposure, and the rounded rate per version.
WITH latest AS (SELECT lead_id, broker_id, arg_max(model_version, (assigned_at, event_id)) AS model_version FROM exposures GROUP BY ALL),
cred AS (SELECT l.model_version, count(*) AS c FROM conversions c JOIN latest l USING (lead_id, broker_id) WHERE c.converted GROUP BY 1),
ex AS (SELECT model_version, count(*) AS e FROM exposures GROUP BY 1)
SELECT ex.model_version, e::BIGINT AS exposures_n, coalesce(c, 0)::BIGINT AS conversions_n,
       round_even(coalesce(c, 0)::DOUBLE / e * 10000, 0) / 10000 AS conversion_rate
FROM ex LEFT JOIN cred USING (model_version)
