-- Rolling-origin backtest: the baseline refitted at eight weekly cutoffs, scored on the next 7 days.
WITH cut AS (
    SELECT b.first_day, CAST(b.last_day - 7 * CAST(j AS INTEGER) AS DATE) AS cutoff,
           CAST(datediff('day', b.first_day, b.last_day - 7 * CAST(j AS INTEGER)) + 1 AS INTEGER) AS days
    FROM bounds b, range(1, 9) AS t(j)
),
cal AS (
    SELECT c.cutoff, CAST(d AS DATE) AS day FROM cut c, generate_series(c.first_day, c.cutoff, INTERVAL 1 DAY) AS t(d)
),
rk AS (
    SELECT DISTINCT c.cutoff, h.origin, h.destination FROM clean_history h JOIN cut c ON h.day <= c.cutoff
),
dn AS (
    SELECT r.cutoff, r.origin, r.destination, cal.day, coalesce(d.demand, 0.0) AS demand
    FROM rk r JOIN cal ON cal.cutoff = r.cutoff
    LEFT JOIN daily d ON d.origin = r.origin AND d.destination = r.destination AND d.day = cal.day
),
st AS (
    SELECT dn.cutoff, dn.origin, dn.destination, sum(dn.demand) / max(c.days) AS overall,
           sum(CASE WHEN dn.day > dn.cutoff - least(28, c.days) THEN dn.demand ELSE 0.0 END) / least(28, max(c.days)) AS recent
    FROM dn JOIN cut c ON c.cutoff = dn.cutoff GROUP BY dn.cutoff, dn.origin, dn.destination
),
wm AS (
    SELECT cutoff, origin, destination, isodow(day) - 1 AS weekday, avg(demand) AS mean_demand FROM dn
    GROUP BY cutoff, origin, destination, isodow(day) - 1
),
fc AS (
    SELECT s.cutoff, s.origin, s.destination, CAST(s.cutoff + CAST(k AS INTEGER) AS DATE) AS day,
           floor(greatest((0.7e0 * s.recent + 0.3e0 * s.overall)
               * CASE WHEN s.overall <= 0 THEN 1.0e0
                      ELSE least(greatest(0.6e0 + 0.4e0 * coalesce(w.mean_demand, s.overall) / s.overall, 0.6e0), 1.4e0) END,
               0.0e0) * 100 + 0.5) / 100 AS f
    FROM st s CROSS JOIN range(1, 8) AS t(k)
    LEFT JOIN wm w ON w.cutoff = s.cutoff AND w.origin = s.origin AND w.destination = s.destination
        AND w.weekday = isodow(CAST(s.cutoff + CAST(k AS INTEGER) AS DATE)) - 1
),
scored AS (
    SELECT fc.cutoff, fc.f, coalesce(d.demand, 0.0) AS a FROM fc
    LEFT JOIN daily d ON d.origin = fc.origin AND d.destination = fc.destination AND d.day = fc.day
)
SELECT cutoff, count(*) AS pairs, avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
       coalesce(100 * avg(abs(a - f) / abs(a)) FILTER (WHERE a <> 0), 0.0) AS mape
FROM scored GROUP BY cutoff
