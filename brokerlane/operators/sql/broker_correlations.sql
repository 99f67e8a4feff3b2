-- Pearson correlation of every ordered pair of double broker columns over pairwise non-null rows.
SELECT 'conversion_rate' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'csat_score' AS column_b, corr(csat_score, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'skill_level' AS column_b, corr(skill_level, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'reliability' AS column_b, corr(reliability, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'conversion_rate' AS column_a, 'efficiency' AS column_b, corr(efficiency, conversion_rate) AS r, count(*) FILTER (WHERE conversion_rate IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'csat_score' AS column_b, corr(csat_score, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'skill_level' AS column_b, corr(skill_level, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'reliability' AS column_b, corr(reliability, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'csat_score' AS column_a, 'efficiency' AS column_b, corr(efficiency, csat_score) AS r, count(*) FILTER (WHERE csat_score IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'csat_score' AS column_b, corr(csat_score, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'skill_level' AS column_b, corr(skill_level, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'reliability' AS column_b, corr(reliability, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'avg_response_time' AS column_a, 'efficiency' AS column_b, corr(efficiency, avg_response_time) AS r, count(*) FILTER (WHERE avg_response_time IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'csat_score' AS column_b, corr(csat_score, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'skill_level' AS column_b, corr(skill_level, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'reliability' AS column_b, corr(reliability, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'skill_level' AS column_a, 'efficiency' AS column_b, corr(efficiency, skill_level) AS r, count(*) FILTER (WHERE skill_level IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'csat_score' AS column_b, corr(csat_score, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'skill_level' AS column_b, corr(skill_level, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'reliability' AS column_b, corr(reliability, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'learning_rate' AS column_a, 'efficiency' AS column_b, corr(efficiency, learning_rate) AS r, count(*) FILTER (WHERE learning_rate IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'csat_score' AS column_b, corr(csat_score, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'skill_level' AS column_b, corr(skill_level, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'reliability' AS column_b, corr(reliability, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'burnout_risk' AS column_a, 'efficiency' AS column_b, corr(efficiency, burnout_risk) AS r, count(*) FILTER (WHERE burnout_risk IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'csat_score' AS column_b, corr(csat_score, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'skill_level' AS column_b, corr(skill_level, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'reliability' AS column_b, corr(reliability, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'reliability' AS column_a, 'efficiency' AS column_b, corr(efficiency, reliability) AS r, count(*) FILTER (WHERE reliability IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'csat_score' AS column_b, corr(csat_score, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'skill_level' AS column_b, corr(skill_level, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'reliability' AS column_b, corr(reliability, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'commission_rate' AS column_a, 'efficiency' AS column_b, corr(efficiency, commission_rate) AS r, count(*) FILTER (WHERE commission_rate IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'csat_score' AS column_b, corr(csat_score, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'skill_level' AS column_b, corr(skill_level, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'reliability' AS column_b, corr(reliability, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'cost_per_lead' AS column_a, 'efficiency' AS column_b, corr(efficiency, cost_per_lead) AS r, count(*) FILTER (WHERE cost_per_lead IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'conversion_rate' AS column_b, corr(conversion_rate, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND conversion_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'csat_score' AS column_b, corr(csat_score, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND csat_score IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'avg_response_time' AS column_b, corr(avg_response_time, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND avg_response_time IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'skill_level' AS column_b, corr(skill_level, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND skill_level IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'learning_rate' AS column_b, corr(learning_rate, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND learning_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'burnout_risk' AS column_b, corr(burnout_risk, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND burnout_risk IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'reliability' AS column_b, corr(reliability, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND reliability IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'commission_rate' AS column_b, corr(commission_rate, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND commission_rate IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'cost_per_lead' AS column_b, corr(cost_per_lead, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND cost_per_lead IS NOT NULL)::BIGINT AS n FROM brokers
UNION ALL SELECT 'efficiency' AS column_a, 'efficiency' AS column_b, corr(efficiency, efficiency) AS r, count(*) FILTER (WHERE efficiency IS NOT NULL AND efficiency IS NOT NULL)::BIGINT AS n FROM brokers
