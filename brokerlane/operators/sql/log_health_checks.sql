-- Sanity checks of the assignment log; the price check measures low-quote minus high-quote conversion rate.
WITH m AS (SELECT quantile_cont(quote_value, 0.5) AS med FROM leads),
q AS (SELECT DISTINCT lead_id, quote_value FROM leads),
p AS (
  SELECT avg(a.converted) FILTER (WHERE q.quote_value <= m.med) AS low, avg(a.converted) FILTER (WHERE q.quote_value > m.med) AS high
  FROM assignments a JOIN q USING (lead_id), m WHERE a.is_assigned = 1 AND q.quote_value IS NOT NULL
),
s AS (
  SELECT count(*) FILTER (WHERE is_assigned = 1 AND (propensity_score IS NULL OR propensity_score <= 0)) AS bad_prop,
         avg(converted) FILTER (WHERE is_assigned = 1) AS conv_rate,
         count(*) FILTER (WHERE market_regime IS NULL) AS no_regime
  FROM assignments
)
SELECT 'propensity_logged' AS check_name, bad_prop::DOUBLE AS value, bad_prop = 0 AS passed FROM s
UNION ALL SELECT 'conversion_band', conv_rate, coalesce(conv_rate BETWEEN 0.05 AND 0.25, FALSE) FROM s
UNION ALL SELECT 'price_effect', low - high, coalesce(low > high, FALSE) FROM p
UNION ALL SELECT 'counterfactual_present', (SELECT count(*) FROM counterfactual)::DOUBLE, (SELECT count(*) FROM counterfactual) > 0
UNION ALL SELECT 'regime_logged', no_regime::DOUBLE, no_regime = 0 FROM s
