-- Size and mix of the lead table.
SELECT count(*)::BIGINT AS n, avg(quote_value) AS mean_quote,
  count(*) FILTER (WHERE multi_product_intent)::DOUBLE / count(*) AS multi_product_share,
  count(*) FILTER (WHERE claims_severity = 'major')::DOUBLE / count(*) AS major_claims_share,
  count(*) FILTER (WHERE insurance_type IS NULL OR language IS NULL OR tenure_years IS NULL)::DOUBLE / count(*) AS incomplete_share
FROM leads
