-- The three best eligible brokers per lead, by brute force over every eligible pair.
WITH l AS (SELECT DISTINCT * FROM leads),
b AS (SELECT * FROM brokers WHERE active),
lr AS (SELECT DISTINCT region AS lead_region FROM leads),
lc AS (
  SELECT lr.lead_region, (SELECT count(*) FROM b WHERE b.region = lr.lead_region) AS local_count FROM lr
),
cand AS (
  SELECT lc.lead_region, b.broker_id FROM lc JOIN b ON b.region = lc.lead_region
  UNION
  SELECT lc.lead_region, b.broker_id
  FROM lc JOIN region_adjacency a ON a.region = lc.lead_region JOIN b ON b.region = a.nearby_region
  WHERE lc.local_count < 5
),
kept AS (
  SELECT DISTINCT c.lead_region, c.broker_id FROM cand c JOIN b USING (broker_id)
  WHERE coalesce(b.current_caseload, 0) <= coalesce(b.capacity, 40)
),
elig AS (
  SELECT lead_region, broker_id FROM kept
  UNION ALL
  SELECT lr.lead_region, b.broker_id FROM lr, b
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.lead_region IS NOT DISTINCT FROM lr.lead_region)
),
terms AS (
  SELECT l.lead_id, l.insurance_type, l.quote_value, l.tenure_years, l.lead_difficulty, l.claims_severity,
         l.multi_product_intent, br.*,
    CASE WHEN l.insurance_type = 'auto' THEN (CASE WHEN br.expertise_auto = 1 THEN 1.0 ELSE 0.0 END)
         WHEN l.insurance_type = 'home' THEN (CASE WHEN br.expertise_home = 1 THEN 1.0 ELSE 0.0 END)
         WHEN l.insurance_type = 'bundle' THEN (CASE WHEN br.expertise_bundle = 1 THEN 1.0
                                                     WHEN br.expertise_auto = 1 AND br.expertise_home = 1 THEN 0.9
                                                     ELSE 0.6 END)
         ELSE 0.0 END AS t_exp,
    CASE WHEN l.language IS NULL THEN 0.8
         WHEN br.languages = 'Bilingual' OR br.languages = l.language THEN 1.0 ELSE 0.3 END AS t_lang,
    1.0 - coalesce(br.current_caseload, 0)::DOUBLE / coalesce(br.capacity, 40) AS w_raw,
    0.6 * coalesce(br.conversion_rate, 0.1) + 0.4 * coalesce(br.csat_score, 3.0) / 5.0 AS q_raw,
    1.0 - coalesce(br.avg_response_time, 8.0) / 24.0 AS r_raw,
    coalesce(br.current_caseload, 0)::DOUBLE / coalesce(br.capacity, 40) AS load_ratio
  FROM l JOIN elig e ON e.lead_region IS NOT DISTINCT FROM l.region
  JOIN brokers br ON br.broker_id = e.broker_id
),
scored AS (
  SELECT *,
    (t_exp + t_lang + least(greatest(w_raw, 0.2), 1.0) + least(greatest(q_raw, 0.0), 1.0)
       + least(greatest(r_raw, 0.5), 1.0)) / 5.0 * (CASE WHEN ribo_licensed THEN 1.1 ELSE 1.0 END) AS m_raw
  FROM terms
),
ms AS (SELECT *, least(greatest(m_raw, 0.1), 1.0) AS match_score FROM scored),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY round_even(match_score * 10000, 0) DESC, broker_id) AS rank
  FROM ms
),
top AS (SELECT * FROM ranked WHERE rank <= 3),
adj AS (
  SELECT *,
    (CASE insurance_type WHEN 'home' THEN 800.0 WHEN 'bundle' THEN 2000.0 ELSE 1400.0 END)
      * (CASE WHEN tenure_years > 0 THEN 0.95 ELSE 1.0 END) AS base
  FROM top
),
sens AS (
  SELECT *, 1.0 / (1.0 + exp(2.0 * (quote_value / base - 1.0))) AS s_raw FROM adj
),
a AS (
  SELECT *,
    match_score * (1.0 - 0.3 * load_ratio) * coalesce(lead_difficulty, 1.0)
      * (CASE WHEN insurance_type IS NULL THEN 1.0
              WHEN s_raw < 0.3 THEN 0.3 WHEN s_raw > 1.2 THEN 1.2 ELSE s_raw END)
      * (CASE claims_severity WHEN 'major' THEN 0.85 WHEN 'minor' THEN 0.95 ELSE 1.0 END)
      * (CASE WHEN multi_product_intent THEN
           (CASE WHEN expertise_bundle = 1 THEN 1.15 WHEN expertise_auto = 1 AND expertise_home = 1 THEN 1.05 ELSE 1.0 END)
         ELSE 1.0 END) AS adjusted
  FROM sens
),
p AS (
  SELECT *, 0.5 / (1.0 + exp(-5.0 * (adjusted - 0.5))) AS p_raw FROM a
)
SELECT lead_id, rank::INTEGER AS rank, broker_id, match_score,
  CASE WHEN p_raw IS NULL THEN NULL WHEN p_raw < 0.02 THEN 0.02 WHEN p_raw > 0.35 THEN 0.35 ELSE p_raw END
    AS conversion_probability,
  round_even((quote_value * commission_rate
    * (CASE WHEN p_raw IS NULL THEN NULL WHEN p_raw < 0.02 THEN 0.02 WHEN p_raw > 0.35 THEN 0.35 ELSE p_raw END)
    - cost_per_lead) * 100, 0) / 100 AS expected_profit
FROM p
