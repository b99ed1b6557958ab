-- Baseline forecast rows above twice their route's largest daily demand of the last 28 calendar days, where that is above zero.
SELECT b.origin, b.destination, b.day, b.forecast, p.recent_peak
FROM baseline b
JOIN (
    SELECT d.origin, d.destination, max(d.demand) AS recent_peak
    FROM dense d, bounds bo
    WHERE d.day > bo.last_day - least(28, bo.days)
    GROUP BY d.origin, d.destination
) p ON p.origin = b.origin AND p.destination = b.destination
WHERE p.recent_peak > 0 AND b.forecast > 2 * p.recent_peak
