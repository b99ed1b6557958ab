-- Pooled error of the baseline forecast against the actual demand that followed.
SELECT count(*) AS pairs, count(*) FILTER (WHERE a <> 0) AS nonzero_pairs,
       avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
       coalesce(100 * avg(abs(a - f) / abs(a)) FILTER (WHERE a <> 0), 0.0) AS mape,
       count(*) FILTER (WHERE a <> 0) > 0
           AND coalesce(100 * avg(abs(a - f) / abs(a)) FILTER (WHERE a <> 0), 0.0) < 15 AS meets_target
FROM (SELECT b.forecast AS f, coalesce(x.actual, 0.0) AS a
      FROM baseline b LEFT JOIN daily_actuals x
        ON x.origin = b.origin AND x.destination = b.destination AND x.day = b.day) s
