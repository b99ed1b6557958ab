-- The clamped weekday multiplier of every route for weekdays 0 to 6.
SELECT s.origin, s.destination, CAST(w.wd AS INTEGER) AS weekday,
       CASE WHEN s.overall <= 0 THEN 1.0e0
            ELSE least(greatest(0.6e0 + 0.4e0 * coalesce(m.mean_demand, s.overall) / s.overall, 0.6e0), 1.4e0)
       END AS factor
FROM route_stats s CROSS JOIN range(0, 7) AS w(wd)
LEFT JOIN weekday_means m ON m.origin = s.origin AND m.destination = s.destination AND m.weekday = w.wd
