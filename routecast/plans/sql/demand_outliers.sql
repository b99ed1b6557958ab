-- Records above twenty times the median positive demand of their route, each record taken once.
SELECT r.record_id, r.origin, r.destination, r.day, r.demand, t.typical
FROM record_history r
JOIN (
    SELECT origin, destination, median(demand) AS typical
    FROM record_history WHERE demand > 0 GROUP BY ALL HAVING count(*) >= 5
) t ON t.origin = r.origin AND t.destination = r.destination
WHERE r.demand > 20 * t.typical
