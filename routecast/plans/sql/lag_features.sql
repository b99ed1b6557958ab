-- Demand 7, 14, 21 and 28 days earlier on every dense route-day.
SELECT origin, destination, day, demand,
       lag(demand, 7) OVER w AS lag_7, lag(demand, 14) OVER w AS lag_14,
       lag(demand, 21) OVER w AS lag_21, lag(demand, 28) OVER w AS lag_28
FROM dense WINDOW w AS (PARTITION BY origin, destination ORDER BY day)
