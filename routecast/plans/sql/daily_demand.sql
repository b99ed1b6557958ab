-- Total demand and record count per route and dated day.
SELECT origin, destination, day, demand, records FROM daily
