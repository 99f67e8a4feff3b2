-- Five match terms and the match score of every distinct logged pair with known ids.
WITH l1 AS (SELECT DISTINCT * FROM leads),
pr AS (SELECT DISTINCT lead_id, broker_id FROM assignments),
t AS (
  SELECT pr.*, l.insurance_type, l.language, l.quote_value, l.tenure_years, l.lead_difficulty, l.claims_severity,
         l.multi_product_intent, l.month, b.expertise_auto, b.expertise_home, b.expertise_bundle, b.ribo_licensed,
         b.commission_rate, b.cost_per_lead,
    CASE WHEN l.insurance_type = 'auto' THEN (CASE WHEN b.expertise_auto = 1 THEN 1.0 ELSE 0.0 END)
         WHEN l.insurance_type = 'home' THEN (CASE WHEN b.expertise_home = 1 THEN 1.0 ELSE 0.0 END)
         WHEN l.insurance_type = 'bundle' THEN (CASE WHEN b.expertise_bundle = 1 THEN 1.0
                                                     WHEN b.expertise_auto = 1 AND b.expertise_home = 1 THEN 0.9 ELSE 0.6 END)
         ELSE 0.0 END AS expertise_term,
    CASE WHEN l.language IS NULL THEN 0.8 WHEN b.languages = 'Bilingual' OR b.languages = l.language THEN 1.0 ELSE 0.3 END AS language_term,
    least(greatest(1.0 - coalesce(b.current_caseload, 0)::DOUBLE / coalesce(b.capacity, 40), 0.2), 1.0) AS workload_term,
    least(greatest(0.6 * coalesce(b.conversion_rate, 0.1) + 0.4 * coalesce(b.csat_score, 3.0) / 5.0, 0.0), 1.0) AS quality_term,
    least(greatest(1.0 - coalesce(b.avg_response_time, 8.0) / 24.0, 0.5), 1.0) AS response_term,
    coalesce(b.current_caseload, 0)::DOUBLE / coalesce(b.capacity, 40) AS load_ratio
  FROM pr JOIN l1 l ON l.lead_id = pr.lead_id JOIN brokers b ON b.broker_id = pr.broker_id
),
m AS (SELECT *, least(greatest((expertise_term + language_term + workload_term + quality_term + response_term) / 5.0
      * (CASE WHEN ribo_licensed THEN 1.1 ELSE 1.0 END), 0.1), 1.0) AS match_score, 1.0 / (1.0 + exp(2.0 * (quote_value / ((CASE insurance_type WHEN 'home' THEN 800.0 WHEN 'bundle' THEN 2000.0 ELSE 1400.0 END)
      * (CASE WHEN tenure_years > 0 THEN 0.95 ELSE 1.0 END)) - 1.0))) AS s_raw FROM t)
SELECT lead_id, broker_id, expertise_term, language_term, workload_term, quality_term, response_term, match_score FROM m
