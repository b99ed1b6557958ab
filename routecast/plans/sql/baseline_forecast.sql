-- The 31-day weekday-seasonal baseline forecast, computed over the dense panel.
SELECT origin, destination, day, forecast FROM baseline ORDER BY day, origin, destination
