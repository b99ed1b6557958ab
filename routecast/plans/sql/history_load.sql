-- The clean history: one row per raw row with both hubs present.
SELECT origin, destination, day, demand FROM clean_history
