-- The dense series of the route with the most clean rows.
WITH busiest AS (
    SELECT origin, destination FROM clean_history GROUP BY origin, destination
    ORDER BY count(*) DESC, origin, destination LIMIT 1
)
SELECT d.origin, d.destination, d.day, d.demand FROM dense d JOIN busiest USING (origin, destination)
