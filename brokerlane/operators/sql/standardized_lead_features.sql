-- Median-filled numeric lead attributes standardised with population mean and deviation.
WITH m AS (SELECT quantile_cont(tenure_years, 0.5) t, quantile_cont(digital_engagement_score, 0.5) d, quantile_cont(quote_value, 0.5) q,
                  quantile_cont(lead_difficulty, 0.5) l, quantile_cont(sophistication, 0.5) s, quantile_cont(patience_hours, 0.5) p FROM leads),
f AS (SELECT lead_id, coalesce(tenure_years, t) AS t, coalesce(digital_engagement_score, d) AS d, coalesce(quote_value, q) AS q,
             coalesce(lead_difficulty, l) AS l, coalesce(sophistication, s) AS s, coalesce(patience_hours, p) AS p FROM leads, m),
st AS (SELECT avg(t) mt, stddev_pop(t) st, avg(d) md, stddev_pop(d) sd, avg(q) mq, stddev_pop(q) sq, avg(l) ml, stddev_pop(l) sl,
              avg(s) ms, stddev_pop(s) ss, avg(p) mp, stddev_pop(p) sp FROM f)
SELECT lead_id,
  CASE WHEN st = 0 THEN 0.0 ELSE (t - mt) / st END AS tenure_years_z,
  CASE WHEN sd = 0 THEN 0.0 ELSE (d - md) / sd END AS digital_engagement_score_z,
  CASE WHEN sq = 0 THEN 0.0 ELSE (q - mq) / sq END AS quote_value_z,
  CASE WHEN sl = 0 THEN 0.0 ELSE (l - ml) / sl END AS lead_difficulty_z,
  CASE WHEN ss = 0 THEN 0.0 ELSE (s - ms) / ss END AS sophistication_z,
  CASE WHEN sp = 0 THEN 0.0 ELSE (p - mp) / sp END AS patience_hours_z
FROM f, st
