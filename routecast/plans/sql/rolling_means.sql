-- Mean demand of the previous 7 and 14 days, the day itself excluded.
SELECT origin, destination, day, demand,
       CASE WHEN day_index >= 7 THEN avg(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
       CASE WHEN day_index >= 14 THEN avg(demand) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS rolling_mean_14
FROM dense WINDOW w AS (PARTITION BY origin, destination ORDER BY day)
