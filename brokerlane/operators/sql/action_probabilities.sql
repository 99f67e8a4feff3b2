-- Softmax of each lead's top candidate scores, also as a JSON map.
WITH b_act AS (SELECT * FROM brokers WHERE active),
lr AS (SELECT DISTINCT region AS lead_region FROM leads),
lc AS (SELECT lr.lead_region, (SELECT count(*) FROM b_act WHERE b_act.region = lr.lead_region) AS local_count FROM lr),
cand AS (
  SELECT lc.lead_region, b_act.broker_id FROM lc JOIN b_act ON b_act.region = lc.lead_region
  UNION
  SELECT lc.lead_region, b_act.broker_id FROM lc JOIN region_adjacency a ON a.region = lc.lead_region
    JOIN b_act ON b_act.region = a.nearby_region WHERE lc.local_count < 5
),
kept AS (SELECT DISTINCT c.lead_region, c.broker_id FROM cand c JOIN b_act USING (broker_id)
         WHERE coalesce(b_act.current_caseload, 0) <= coalesce(b_act.capacity, 40)),
elig AS (
  SELECT lead_region, broker_id FROM kept
  UNION ALL
  SELECT lr.lead_region, b_act.broker_id FROM lr, b_act
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.lead_region IS NOT DISTINCT FROM lr.lead_region)
),
top_pairs AS (
  SELECT DISTINCT l.lead_id, e.broker_id FROM (SELECT DISTINCT lead_id, region FROM leads) l
  JOIN elig e ON e.lead_region IS NOT DISTINCT FROM l.region
  WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.lead_id = l.lead_id AND a.broker_id = e.broker_id)
),
l1 AS (SELECT DISTINCT * FROM leads),
pr AS (SELECT * FROM top_pairs),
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
      * (CASE WHEN tenure_years > 0 THEN 0.95 ELSE 1.0 END)) - 1.0))) AS s_raw FROM t),
ranked AS (SELECT lead_id, broker_id, match_score,
           row_number() OVER (PARTITION BY lead_id ORDER BY round_even(match_score * 10000, 0) DESC, broker_id) AS rank FROM m),
top AS (SELECT * FROM ranked WHERE rank <= 10),
sm AS (SELECT lead_id, broker_id, exp(match_score) / sum(exp(match_score)) OVER (PARTITION BY lead_id) AS probability FROM top),
js AS (SELECT lead_id, '{' || string_agg('"' || broker_id || '":' || (round_even(probability * 1000000, 0) / 1000000)::VARCHAR, ',' ORDER BY broker_id) || '}' AS probability_map
       FROM sm GROUP BY lead_id)
SELECT sm.lead_id, sm.broker_id, sm.probability, js.probability_map FROM sm JOIN js USING (lead_id)
