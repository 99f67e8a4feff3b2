-- A/B arm of each exposed lead from the full 128-bit MD5 of its id modulo 100.
WITH b AS (
  SELECT lead_id, ((36 * ('0x' || substr(md5(lead_id), 1, 8))::UBIGINT + 16 * ('0x' || substr(md5(lead_id), 9, 8))::UBIGINT
          + 96 * ('0x' || substr(md5(lead_id), 17, 8))::UBIGINT + ('0x' || substr(md5(lead_id), 25, 8))::UBIGINT) % 100)::INTEGER AS bucket
  FROM (SELECT DISTINCT lead_id FROM exposures)
)
SELECT lead_id, bucket, CASE WHEN bucket < 50 THEN 'v1.1.0' ELSE 'v1.0.10' END AS arm FROM b
