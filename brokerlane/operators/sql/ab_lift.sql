-- Relative lift of the candidate's rounded conversion rate over the champion's.
WITH latest AS (SELECT lead_id, broker_id, arg_max(model_version, (assigned_at, event_id)) AS model_version FROM exposures GROUP BY ALL),
cred AS (SELECT l.model_version, count(*) AS c FROM conversions c JOIN latest l USING (lead_id, broker_id) WHERE c.converted GROUP BY 1),
ex AS (SELECT model_version, count(*) AS e FROM exposures GROUP BY 1),
res AS (SELECT ex.model_version, round_even(coalesce(c, 0)::DOUBLE / e * 10000, 0) / 10000 AS rate FROM ex LEFT JOIN cred USING (model_version)),
r AS (SELECT max(rate) FILTER (WHERE model_version = 'v1.0.10') AS champion_rate, max(rate) FILTER (WHERE model_version = 'v1.1.0') AS candidate_rate FROM res),
l AS (SELECT *, CASE WHEN champion_rate = 0 THEN NULL ELSE (candidate_rate - champion_rate) / champion_rate END AS lift FROM r)
SELECT champion_rate, candidate_rate, lift, CASE WHEN lift IS NOT NULL THEN printf('%.1f%%', lift * 100) END AS lift_text,
       NULL::DOUBLE AS p_value
FROM l
