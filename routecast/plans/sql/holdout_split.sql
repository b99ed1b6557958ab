-- Each model row labelled train (up to the last day minus 7) or validate.
SELECT d.origin, d.destination, d.day, CASE WHEN d.day <= b.last_day - 7 THEN 'train' ELSE 'validate' END AS split
FROM dense d, bounds b WHERE d.day_index >= 28
