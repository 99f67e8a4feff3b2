-- Served model version and route of each scoring request.
WITH r AS (
  SELECT request_id, model_version AS mv, trim(model_version) AS t,
    ((36 * ('0x' || substr(md5(lead_id), 1, 8))::UBIGINT + 16 * ('0x' || substr(md5(lead_id), 9, 8))::UBIGINT
      + 96 * ('0x' || substr(md5(lead_id), 17, 8))::UBIGINT + ('0x' || substr(md5(lead_id), 25, 8))::UBIGINT) % 100) AS bucket
  FROM requests
),
k AS (
  SELECT *, CASE WHEN mv IS NULL OR t = '' THEN 'ab' WHEN lower(t) = 'latest' OR ends_with(t, '(Latest)') THEN 'alias'
                 WHEN mv IN ('v1.0.9', 'v1.0.10', 'v1.1.0') THEN 'explicit' ELSE 'fallback' END AS route
  FROM r
)
SELECT request_id,
  CASE route WHEN 'ab' THEN (CASE WHEN bucket < 50 THEN 'v1.1.0' ELSE 'v1.0.10' END) WHEN 'alias' THEN 'v1.1.0'
             WHEN 'explicit' THEN mv ELSE 'v1.0.10' END AS served_version,
  route, route = 'ab' AS exposed
FROM k
