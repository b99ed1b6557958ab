-- Sample standard deviation of the previous 7 days, the day itself excluded.
SELECT origin, destination, day,
       CASE WHEN day_index >= 7 THEN stddev_samp(demand) OVER (
           PARTITION BY origin, destination ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7
FROM dense
