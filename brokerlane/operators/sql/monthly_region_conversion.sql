-- Monthly conversion and profit of assigned attempts by lead region.
SELECT l.region, date_trunc('month', a.assignment_date)::DATE AS month_start, count(*)::BIGINT AS attempts,
  sum(a.converted)::BIGINT AS conversions, avg(a.converted) AS conversion_rate, sum(a.profit) AS profit
FROM assignments a JOIN (SELECT DISTINCT lead_id, region FROM leads) l USING (lead_id)
WHERE a.is_assigned = 1 GROUP BY ALL
