-- Routes with no dated row in the last 28 history days.
SELECT c.origin, c.destination, max(c.day) AS last_seen
FROM clean_history c
GROUP BY c.origin, c.destination
HAVING count(*) FILTER (WHERE c.day BETWEEN (SELECT last_day FROM bounds) - 27 AND (SELECT last_day FROM bounds)) = 0
