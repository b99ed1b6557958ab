-- Mean demand per route and weekday over the calendar.
SELECT origin, destination, CAST(weekday AS INTEGER) AS weekday, mean_demand FROM weekday_means
