-- Every calendar day of the history with its index.
SELECT day, day_index FROM calendar
