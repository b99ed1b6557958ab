-- Demand of every origin on each special day beside the same weekdays up to four weeks before and after.
SELECT o.origin, s.day, s.kind, coalesce(d.demand, 0.0) AS demand, u.usual,
       CASE WHEN u.usual > 0 THEN coalesce(d.demand, 0.0) / u.usual END AS ratio
FROM (SELECT DISTINCT origin FROM route_keys) o
CROSS JOIN special s
LEFT JOIN (SELECT origin, day, sum(demand) AS demand FROM daily GROUP BY ALL) d ON d.origin = o.origin AND d.day = s.day
LEFT JOIN (
    SELECT e.origin, s.day, avg(e.demand) AS usual
    FROM special s
    JOIN (SELECT origin, day, sum(demand) AS demand FROM dense GROUP BY ALL) e
        ON abs(datediff('day', s.day, e.day)) IN (7, 14, 21, 28) AND e.day NOT IN (SELECT day FROM special)
    GROUP BY ALL
) u ON u.origin = o.origin AND u.day = s.day
