-- Baseline forecast against actual demand, for every forecast day with an actual row.
SELECT day, sum(coalesce(b.forecast, 0)) AS forecast_total,
       sum(CASE WHEN b.forecast IS NOT NULL THEN coalesce(a.actual, 0) ELSE 0 END) AS actual_total,
       sum(CASE WHEN b.forecast IS NOT NULL THEN abs(coalesce(a.actual, 0) - b.forecast) ELSE 0 END) AS absolute_error,
       sum(CASE WHEN b.forecast IS NULL THEN a.actual ELSE 0 END) AS unplanned_demand
FROM baseline b FULL JOIN daily_actuals a USING (origin, destination, day)
WHERE day IN (SELECT day FROM horizon) AND day IN (SELECT day FROM daily_actuals)
GROUP BY day
