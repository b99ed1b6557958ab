-- Calendar features of every history day.
SELECT day, CAST(month(day) AS INTEGER) AS month, CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(isodow(day) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN dayofmonth(day) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN day = last_day(day) THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN strftime(day, '%m-%d') IN ('01-01', '04-23', '05-01', '05-19', '07-15', '08-30', '10-29')
              OR day BETWEEN DATE '2026-03-19' AND DATE '2026-03-22'
              OR day BETWEEN DATE '2026-05-26' AND DATE '2026-05-30' THEN 1 ELSE 0 END AS is_holiday,
       CASE WHEN day BETWEEN DATE '2026-11-08' AND DATE '2026-11-14'
              OR day BETWEEN DATE '2026-11-23' AND DATE '2026-11-30' THEN 1 ELSE 0 END AS is_discount_season
FROM calendar
