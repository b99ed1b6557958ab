-- The 31 days after the last history day.
SELECT step, day FROM horizon
