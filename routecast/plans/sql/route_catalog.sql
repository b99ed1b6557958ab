-- Every observed route with its record count, active days, first and last day and total demand.
SELECT origin, destination, count(*) AS records, count(DISTINCT day) AS active_days,
       min(day) AS first_day, max(day) AS last_day, sum(demand) AS total_demand
FROM clean_history GROUP BY origin, destination
