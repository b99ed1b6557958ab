-- Recursive 30-day forecast with the same weekday last week as predictor, trend blending and
-- compounding uplifts, fed back into a buffer of the kept history values.
WITH RECURSIVE state AS (
    SELECT d.origin, d.destination, max(b.last_day) AS last_day,
           list(d.demand ORDER BY d.day) FILTER (WHERE d.day_index >= b.days - least(28, b.days - 28)) AS tail,
           sum(d.demand) FILTER (WHERE d.day_index >= 28) AS total, max(b.days) - 28 AS n
    FROM dense d, bounds b GROUP BY d.origin, d.destination
),
rec AS (
    SELECT origin, destination, last_day, 0 AS step, tail, total, n, CAST(NULL AS DOUBLE) AS value FROM state
    UNION ALL
    SELECT origin, destination, last_day, next_step,
           list_slice(list_append(tail, v), greatest(len(tail) + 1 - 27, 1), len(tail) + 1),
           total + v, n + 1, v
    FROM (
        SELECT origin, destination, last_day, next_step, tail, total, n,
               greatest(0.65e0 * lag7 + 0.35e0 * (0.94e0 * rm7 + 0.06e0 * lag7), 0.0e0) * 1.05e0
                   * CASE WHEN month(last_day + next_step) IN (12, 1, 2) THEN 1.08e0 ELSE 1.0e0 END AS v
        FROM (
            SELECT origin, destination, last_day, step + 1 AS next_step, tail, total, n,
                   CASE WHEN n >= 7 THEN tail[-7] ELSE total / n END AS lag7,
                   list_sum(list_slice(tail, len(tail) - least(7, len(tail)) + 1, len(tail))) / least(7, len(tail)) AS rm7
            FROM rec WHERE step < 30
        ) features
    ) valued
)
SELECT origin, destination, CAST(last_day + step AS DATE) AS day, CAST(step AS INTEGER) AS step, value AS forecast
FROM rec WHERE step >= 1
