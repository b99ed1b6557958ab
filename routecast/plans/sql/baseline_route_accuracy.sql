-- Per-route error of the baseline forecast against the actual demand that followed.
SELECT origin, destination, sum(f) AS forecast_total, sum(a) AS actual_total, avg(abs(a - f)) AS mae,
       coalesce(100 * avg(abs(a - f) / abs(a)) FILTER (WHERE a <> 0), 0.0) AS mape,
       count(*) FILTER (WHERE a <> 0) AS nonzero_days
FROM (SELECT b.origin, b.destination, b.forecast AS f, coalesce(x.actual, 0.0) AS a
      FROM baseline b LEFT JOIN daily_actuals x
        ON x.origin = b.origin AND x.destination = b.destination AND x.day = b.day) s
GROUP BY origin, destination
