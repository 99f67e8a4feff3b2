-- Field rules broken by each scoring request, in a fixed order.
SELECT r.request_id,
  len(f.failed) = 0 AS accepted, f.failed
FROM requests r,
LATERAL (SELECT list_filter([
    CASE WHEN r.lead_id IS NULL OR r.broker_id IS NULL OR r.insurance_type IS NULL OR r.language IS NULL
           OR r.claims_risk IS NULL OR r.quote_value IS NULL OR r.lead_difficulty IS NULL OR r.sophistication IS NULL
           OR r.patience_hours IS NULL OR r.month IS NULL OR r.hour_of_day IS NULL OR r.lead_dayofweek IS NULL
           OR r.lead_quarter IS NULL THEN 'missing_field' END,
    CASE WHEN r.insurance_type NOT IN ('Auto', 'Home', 'Bundle') THEN 'insurance_type' END,
    CASE WHEN r.language NOT IN ('English', 'French', 'Other') THEN 'language' END,
    CASE WHEN r.claims_risk NOT IN ('None', 'Minor', 'Major') THEN 'claims_risk' END,
    CASE WHEN r.lead_difficulty < 0 OR r.lead_difficulty > 1 THEN 'difficulty' END,
    CASE WHEN r.sophistication < 0 OR r.sophistication > 1 THEN 'sophistication' END,
    CASE WHEN r.month < 1 OR r.month > 12 THEN 'month' END,
    CASE WHEN r.hour_of_day < 0 OR r.hour_of_day > 23 THEN 'hour' END,
    CASE WHEN r.lead_dayofweek < 0 OR r.lead_dayofweek > 6 THEN 'weekday' END,
    CASE WHEN r.lead_quarter < 1 OR r.lead_quarter > 4 THEN 'quarter' END,
    CASE WHEN r.broker_id IS NOT NULL AND r.broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL)
         THEN 'unknown_broker' END
  ], lambda x: x IS NOT NULL) AS failed) f
