-- Population stability index of request attributes against leads: decile bins of numbers, one bin per category, one for missing values.
WITH l AS (SELECT DISTINCT ON (lead_id) *, claims_severity AS claims FROM leads),
r AS (SELECT *, claims_risk AS claims FROM requests),
numbers AS (
  SELECT true AS is_lead, attribute, value FROM (UNPIVOT (SELECT COLUMNS(['quote_value', 'lead_difficulty', 'sophistication', 'patience_hours', 'digital_engagement_score', 'tenure_years']) FROM l) ON COLUMNS(*) INTO NAME attribute VALUE value)
  UNION ALL
  SELECT false, attribute, value FROM (UNPIVOT (SELECT COLUMNS(['quote_value', 'lead_difficulty', 'sophistication', 'patience_hours', 'digital_engagement_score', 'tenure_years']) FROM r) ON COLUMNS(*) INTO NAME attribute VALUE value)),
present AS (SELECT * FROM numbers WHERE NOT isnan(value)),
ranked AS (
  SELECT attribute, value, count(*) OVER (PARTITION BY attribute ORDER BY value) AS upto, count(*) OVER (PARTITION BY attribute) AS total
  FROM present WHERE is_lead),
edges AS (SELECT attribute, k, min(value) AS edge FROM ranked, range(1, 10) t(k) WHERE 10 * upto >= k * total GROUP BY ALL),
categories AS (
  SELECT true AS is_lead, attribute, lower(trim(value)) AS bin FROM (UNPIVOT (SELECT insurance_type, language, claims, month::VARCHAR AS month, hour_of_day::VARCHAR AS hour_of_day, is_weekend::VARCHAR AS is_weekend, multi_product_intent::VARCHAR AS multi_product_intent FROM l) ON COLUMNS(*) INTO NAME attribute VALUE value)
  UNION ALL
  SELECT false, attribute, lower(trim(value)) FROM (UNPIVOT (SELECT insurance_type, language, claims, month::VARCHAR AS month, hour_of_day::VARCHAR AS hour_of_day, is_weekend::VARCHAR AS is_weekend, multi_product_intent::VARCHAR AS multi_product_intent FROM r) ON COLUMNS(*) INTO NAME attribute VALUE value)),
binned AS (
  SELECT is_lead, attribute, (SELECT count(*) FROM edges e WHERE e.attribute = p.attribute AND e.edge < p.value)::VARCHAR AS bin FROM present p
  UNION ALL SELECT * FROM categories),
counted AS (SELECT attribute, bin, count(*) FILTER (WHERE is_lead) AS a, count(*) FILTER (WHERE NOT is_lead) AS b FROM binned GROUP BY ALL),
totals AS (SELECT (SELECT count(*) FROM l) AS n, (SELECT count(*) FROM r) AS m),
missing AS (SELECT attribute, NULL AS bin, n - sum(a) AS a, m - sum(b) AS b FROM counted, totals GROUP BY attribute, n, m),
shares AS (
  SELECT attribute, bin, a::DOUBLE / n AS p, b::DOUBLE / m AS q
  FROM (SELECT * FROM counted UNION ALL SELECT * FROM missing WHERE a + b > 0), totals),
drift AS (
  SELECT attribute, coalesce(sum(p) FILTER (WHERE bin IS NULL), 0) AS lead_missing_rate, coalesce(sum(q) FILTER (WHERE bin IS NULL), 0) AS request_missing_rate,
    sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS psi
  FROM shares GROUP BY attribute)
SELECT *, CASE WHEN psi < 0.1 THEN 'stable' WHEN psi > 0.25 THEN 'major' ELSE 'moderate' END AS level FROM drift
