-- Demand of the previous day on every dense route-day.
SELECT origin, destination, day, demand, lag(demand, 1) OVER (PARTITION BY origin, destination ORDER BY day) AS lag_1
FROM dense
