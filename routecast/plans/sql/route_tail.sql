-- The last 28 calendar days of every route.
SELECT d.origin, d.destination, d.day, d.demand FROM dense d, bounds b
WHERE d.day > b.last_day - least(28, b.days)
