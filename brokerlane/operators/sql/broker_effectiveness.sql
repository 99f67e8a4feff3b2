-- Effective skill and response chance of each broker.
WITH b AS (SELECT *, current_caseload / coalesce(capacity, 40)::DOUBLE AS w,
                  skill_level + learning_rate * (1 - skill_level) * 0.5 AS learned FROM brokers),
c AS (SELECT *, CASE WHEN learned > 0.95 THEN 0.95 ELSE learned END AS learned_c,
             CASE WHEN burnout_risk + 0.05 * w > 0.8 THEN 0.8 ELSE burnout_risk + 0.05 * w END AS b2 FROM b)
SELECT broker_id, learned_c * (1 - burnout_risk / 2) AS effective_skill, reliability * (1 - b2 / 2) * efficiency AS response_chance FROM c
