-- Total baseline forecast leaving each origin hub per day.
SELECT origin, day, sum(forecast) AS total_forecast, count(*) AS routes FROM baseline GROUP BY origin, day
