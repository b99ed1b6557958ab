-- Shared definitions for the DuckDB check queries, over views named like the
-- Parquet tables (desi_records, desi_actuals, transfer_hubs).
-- ws: every Unicode White_Space code point; plain: a plain dotted decimal.
ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
        || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
clean_history AS (
    SELECT trim(CAST(r.origin_hub AS VARCHAR), ws.chars) AS origin,
           trim(CAST(r.destination_hub AS VARCHAR), ws.chars) AS destination,
           CAST(r.ship_date AS DATE) AS day,
           CASE WHEN regexp_full_match(r.total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(r.total_desi AS DOUBLE) ELSE 0.0 END AS demand
    FROM desi_records r, ws
    WHERE r.origin_hub IS NOT NULL AND r.destination_hub IS NOT NULL
),
clean_actuals AS (
    SELECT trim(CAST(r.origin_hub AS VARCHAR), ws.chars) AS origin,
           trim(CAST(r.destination_hub AS VARCHAR), ws.chars) AS destination,
           CAST(r.ship_date AS DATE) AS day,
           CASE WHEN regexp_full_match(r.total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(r.total_desi AS DOUBLE) ELSE 0.0 END AS demand
    FROM desi_actuals r, ws
    WHERE r.origin_hub IS NOT NULL AND r.destination_hub IS NOT NULL
),
daily AS (
    SELECT origin, destination, day, sum(demand) AS demand, count(*) AS records
    FROM clean_history WHERE day IS NOT NULL GROUP BY ALL
),
daily_actuals AS (
    SELECT origin, destination, day, sum(demand) AS actual
    FROM clean_actuals WHERE day IS NOT NULL GROUP BY ALL
),
bounds AS (
    SELECT min(day) AS first_day, max(day) AS last_day,
           CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS days
    FROM clean_history
),
calendar AS (
    SELECT CAST(d AS DATE) AS day, CAST(datediff('day', b.first_day, CAST(d AS DATE)) AS INTEGER) AS day_index
    FROM bounds b, generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) AS t(d)
),
route_keys AS (
    SELECT DISTINCT origin, destination FROM clean_history
),
dense AS (
    SELECT r.origin, r.destination, c.day, c.day_index, coalesce(d.demand, 0.0) AS demand
    FROM route_keys r CROSS JOIN calendar c
    LEFT JOIN daily d ON d.origin = r.origin AND d.destination = r.destination AND d.day = c.day
),
horizon AS (
    SELECT CAST(s AS INTEGER) AS step, CAST(b.last_day + CAST(s AS INTEGER) AS DATE) AS day
    FROM bounds b, range(1, 32) AS t(s)
),
route_stats AS (
    SELECT d.origin, d.destination,
           sum(d.demand) / max(b.days) AS overall,
           sum(CASE WHEN d.day > b.last_day - least(28, b.days) THEN d.demand ELSE 0.0 END)
               / least(28, max(b.days)) AS recent
    FROM dense d, bounds b GROUP BY d.origin, d.destination
),
weekday_means AS (
    SELECT origin, destination, isodow(day) - 1 AS weekday, avg(demand) AS mean_demand
    FROM dense GROUP BY ALL
),
baseline AS (
    SELECT s.origin, s.destination, h.day,
           floor(greatest(
               (0.7e0 * s.recent + 0.3e0 * s.overall)
               * CASE WHEN s.overall <= 0 THEN 1.0e0
                      ELSE least(greatest(0.6e0 + 0.4e0 * coalesce(w.mean_demand, s.overall) / s.overall, 0.6e0), 1.4e0)
                 END,
               0.0e0) * 100 + 0.5) / 100 AS forecast
    FROM route_stats s CROSS JOIN horizon h
    LEFT JOIN weekday_means w ON w.origin = s.origin AND w.destination = s.destination
        AND w.weekday = isodow(h.day) - 1
),
record_history AS (
    SELECT DISTINCT r.record_id,
           trim(CAST(r.origin_hub AS VARCHAR), ws.chars) AS origin,
           trim(CAST(r.destination_hub AS VARCHAR), ws.chars) AS destination,
           CAST(r.ship_date AS DATE) AS day,
           CASE WHEN regexp_full_match(r.total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(r.total_desi AS DOUBLE) ELSE 0.0 END AS demand
    FROM desi_records r, ws
    WHERE r.origin_hub IS NOT NULL AND r.destination_hub IS NOT NULL
),
special AS (
    SELECT day, CASE
        WHEN strftime(day, '%m-%d') IN ('01-01', '04-23', '05-01', '05-19', '07-15', '08-30', '10-29')
            OR day BETWEEN DATE '2025-03-29' AND DATE '2025-04-01' OR day BETWEEN DATE '2025-06-05' AND DATE '2025-06-09'
            OR day BETWEEN DATE '2026-03-19' AND DATE '2026-03-22' OR day BETWEEN DATE '2026-05-26' AND DATE '2026-05-30'
            THEN 'holiday'
        WHEN day BETWEEN DATE '2025-11-08' AND DATE '2025-11-14' OR day BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
            THEN 'campaign' END AS kind
    FROM calendar WHERE kind IS NOT NULL
)
