-- Records exported more than once.
SELECT record_id, count(*) AS copies FROM desi_records GROUP BY record_id HAVING count(*) > 1
