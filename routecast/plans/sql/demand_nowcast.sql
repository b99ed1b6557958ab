-- Known demand of the last 28 days over the share of settled demand that had arrived at the same age.
WITH arrivals AS (
    SELECT trim(CAST(r.origin_hub AS VARCHAR), ws.chars) AS origin, CAST(r.ship_date AS DATE) AS day,
           greatest(datediff('day', CAST(r.ship_date AS DATE), CAST(r.loaded_at AS DATE)), 0) AS delay,
           CAST(r.loaded_at AS DATE) <= b.last_day AS is_known,
           CASE WHEN regexp_full_match(r.total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(r.total_desi AS DOUBLE) ELSE 0.0 END AS demand
    FROM desi_records r, ws, bounds b
    WHERE r.origin_hub IS NOT NULL AND r.destination_hub IS NOT NULL AND r.ship_date IS NOT NULL
),
shares AS (
    SELECT k AS age, sum(a.demand) FILTER (a.delay <= k) / nullif(greatest(sum(a.demand), 0), 0) AS share
    FROM range(28) AS t(k), arrivals a, bounds b
    WHERE a.is_known AND a.day <= b.last_day - 90 GROUP BY k
),
recent AS (
    SELECT o.origin, b.last_day - CAST(k AS INTEGER) AS day, k AS age
    FROM (SELECT DISTINCT origin FROM arrivals) o, range(28) AS t(k), bounds b
)
SELECT r.origin, r.day, coalesce(sum(a.demand) FILTER (a.is_known), 0) AS known,
       CASE WHEN any_value(s.share) > 0 THEN coalesce(sum(a.demand) FILTER (a.is_known), 0) / any_value(s.share) END AS estimated,
       coalesce(sum(a.demand), 0) AS eventual
FROM recent r LEFT JOIN arrivals a ON a.origin = r.origin AND a.day = r.day LEFT JOIN shares s ON s.age = r.age
GROUP BY r.origin, r.day
