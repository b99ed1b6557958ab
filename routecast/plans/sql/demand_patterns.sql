-- Routes by how often they have demand (adi) and how much the amounts vary (cv2).
SELECT origin, destination, demand_days, adi, cv2,
       CASE WHEN demand_days = 0 THEN 'none'
            WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
            WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM (
    SELECT origin, destination, count(*) FILTER (demand > 0) AS demand_days,
           count(*) / nullif(count(*) FILTER (demand > 0), 0) AS adi,
           pow(stddev_pop(demand) FILTER (demand > 0) / avg(demand) FILTER (demand > 0), 2) AS cv2
    FROM dense GROUP BY origin, destination
)
