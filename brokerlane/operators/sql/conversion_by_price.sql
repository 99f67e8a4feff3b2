-- Assigned conversion rate above vs at-or-below the median lead quote.
WITH m AS (SELECT quantile_cont(quote_value, 0.5) AS median_quote FROM leads),
r AS (
  SELECT CASE WHEN q.quote_value > m.median_quote THEN 'above' ELSE 'at_or_below' END AS band, a.converted
  FROM assignments a JOIN (SELECT DISTINCT lead_id, quote_value FROM leads) q USING (lead_id), m
  WHERE a.is_assigned = 1 AND q.quote_value IS NOT NULL
),
b AS (SELECT * FROM (VALUES ('above'), ('at_or_below')) t(band))
SELECT b.band, (SELECT median_quote FROM m) AS median_quote, count(r.band)::BIGINT AS attempts,
       coalesce(sum(r.converted), 0)::BIGINT AS conversions, sum(r.converted)::DOUBLE / nullif(count(r.band), 0) AS rate
FROM b LEFT JOIN r USING (band) GROUP BY b.band
