-- Frequency and share of each market regime.
SELECT market_regime, count(*)::BIGINT AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM assignments WHERE market_regime IS NOT NULL GROUP BY market_regime
