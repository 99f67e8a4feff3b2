-- Expected premium by type and tenure, and the clipped logistic price sensitivity.
WITH l AS (SELECT DISTINCT lead_id, insurance_type, tenure_years, quote_value FROM leads),
b AS (SELECT lead_id, quote_value, (CASE insurance_type WHEN 'home' THEN 800.0 WHEN 'bundle' THEN 2000.0 ELSE 1400.0 END)
        * (CASE WHEN tenure_years > 0 THEN 0.95 ELSE 1.0 END) AS base_premium FROM l),
s AS (SELECT *, 1.0 / (1.0 + exp(2.0 * (quote_value / base_premium - 1.0))) AS s_raw FROM b)
SELECT lead_id, base_premium, CASE WHEN s_raw IS NULL THEN NULL WHEN s_raw < 0.3 THEN 0.3 WHEN s_raw > 1.2 THEN 1.2 ELSE s_raw END AS sensitivity
FROM s
