-- Holdout error of predicting each day by the same weekday one week earlier.
WITH f AS (
    SELECT d.day, d.day_index, d.demand AS a,
           lag(d.demand, 7) OVER (PARTITION BY d.origin, d.destination ORDER BY d.day) AS p
    FROM dense d
), v AS (SELECT a, p FROM f, bounds b WHERE f.day_index >= 28 AND f.day > b.last_day - 7)
SELECT count(*) AS rows, count(*) FILTER (WHERE a <> 0) AS nonzero_rows,
       avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       coalesce(100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a <> 0), 0.0) AS mape,
       count(*) FILTER (WHERE a <> 0) > 0
           AND coalesce(100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a <> 0), 0.0) < 15 AS meets_target
FROM v
