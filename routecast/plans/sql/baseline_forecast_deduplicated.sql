-- The baseline forecast over one row per exported record, computed over its own dense panel.
WITH dedup AS (
    SELECT * FROM desi_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_id) = 1
),
dd_clean AS (
    SELECT trim(CAST(r.origin_hub AS VARCHAR), ws.chars) AS origin,
           trim(CAST(r.destination_hub AS VARCHAR), ws.chars) AS destination,
           CAST(r.ship_date AS DATE) AS day,
           CASE WHEN regexp_full_match(r.total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(r.total_desi AS DOUBLE) ELSE 0.0 END AS demand
    FROM dedup r, ws
    WHERE r.origin_hub IS NOT NULL AND r.destination_hub IS NOT NULL
),
dd_daily AS (
    SELECT origin, destination, day, sum(demand) AS demand FROM dd_clean WHERE day IS NOT NULL GROUP BY ALL
),
dd_bounds AS (
    SELECT min(day) AS first_day, max(day) AS last_day, CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS days
    FROM dd_clean
),
dd_calendar AS (
    SELECT CAST(d AS DATE) AS day FROM dd_bounds b, generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) AS t(d)
),
dd_dense AS (
    SELECT r.origin, r.destination, c.day, coalesce(d.demand, 0.0) AS demand
    FROM (SELECT DISTINCT origin, destination FROM dd_clean) r CROSS JOIN dd_calendar c
    LEFT JOIN dd_daily d ON d.origin = r.origin AND d.destination = r.destination AND d.day = c.day
),
dd_stats AS (
    SELECT d.origin, d.destination, sum(d.demand) / max(b.days) AS overall,
           sum(CASE WHEN d.day > b.last_day - least(28, b.days) THEN d.demand ELSE 0.0 END) / least(28, max(b.days)) AS recent
    FROM dd_dense d, dd_bounds b GROUP BY d.origin, d.destination
),
dd_weekdays AS (
    SELECT origin, destination, isodow(day) - 1 AS weekday, avg(demand) AS mean_demand FROM dd_dense GROUP BY ALL
),
dd_horizon AS (
    SELECT CAST(b.last_day + CAST(s AS INTEGER) AS DATE) AS day FROM dd_bounds b, range(1, 32) AS t(s)
)
SELECT s.origin, s.destination, h.day,
       floor(greatest((0.7e0 * s.recent + 0.3e0 * s.overall)
           * CASE WHEN s.overall <= 0 THEN 1.0e0
                  ELSE least(greatest(0.6e0 + 0.4e0 * coalesce(w.mean_demand, s.overall) / s.overall, 0.6e0), 1.4e0) END,
           0.0e0) * 100 + 0.5) / 100 AS forecast
FROM dd_stats s CROSS JOIN dd_horizon h
LEFT JOIN dd_weekdays w ON w.origin = s.origin AND w.destination = s.destination AND w.weekday = isodow(h.day) - 1
