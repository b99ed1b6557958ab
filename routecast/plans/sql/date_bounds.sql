-- First and last history day and the days between them.
SELECT first_day, last_day, days FROM bounds
