-- Right-closed quartile tier of every lead row's quote.
WITH q AS (SELECT quantile_cont(quote_value, 0.25) q1, quantile_cont(quote_value, 0.5) q2, quantile_cont(quote_value, 0.75) q3 FROM leads)
SELECT lead_id, quote_value,
  CASE WHEN quote_value IS NULL THEN NULL WHEN quote_value <= q1 THEN 'low' WHEN quote_value <= q2 THEN 'mid_low'
       WHEN quote_value <= q3 THEN 'mid_high' ELSE 'high' END AS tier
FROM leads, q
