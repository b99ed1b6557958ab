-- Lag and rolling-mean inputs of every route's first forecast day from its kept buffer.
WITH buf AS (
    SELECT d.origin, d.destination, d.demand, b.days - d.day_index AS from_end, b.days - 28 AS n, b.last_day
    FROM dense d, bounds b WHERE d.day_index >= 28
), s AS (
    SELECT origin, destination, max(last_day) + 1 AS day, max(n) AS n, avg(demand) AS buffer_mean,
           max(demand) FILTER (WHERE from_end = 7) AS v7, max(demand) FILTER (WHERE from_end = 14) AS v14,
           max(demand) FILTER (WHERE from_end = 21) AS v21, max(demand) FILTER (WHERE from_end = 28) AS v28,
           avg(demand) FILTER (WHERE from_end <= 7) AS rolling_mean_7,
           avg(demand) FILTER (WHERE from_end <= 14) AS rolling_mean_14
    FROM buf GROUP BY origin, destination
)
SELECT origin, destination, day,
       CASE WHEN n >= 7 THEN v7 ELSE buffer_mean END AS lag_7,
       CASE WHEN n >= 14 THEN v14 ELSE buffer_mean END AS lag_14,
       CASE WHEN n >= 21 THEN v21 ELSE buffer_mean END AS lag_21,
       CASE WHEN n >= 28 THEN v28 ELSE buffer_mean END AS lag_28,
       rolling_mean_7, rolling_mean_14,
       0.94e0 * rolling_mean_7 + 0.06e0 * CASE WHEN n >= 7 THEN v7 ELSE buffer_mean END AS trend
FROM s
