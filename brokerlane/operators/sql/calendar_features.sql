-- Weekday (Monday 0), ISO week (0 when missing), quarter and year of each lead date.
SELECT lead_id, (isodow(lead_date) - 1)::INTEGER AS lead_dayofweek, coalesce(weekofyear(lead_date), 0)::INTEGER AS lead_weekofyear,
       quarter(lead_date)::INTEGER AS lead_quarter, year(lead_date)::INTEGER AS lead_year
FROM (SELECT DISTINCT lead_id, lead_date FROM leads)
