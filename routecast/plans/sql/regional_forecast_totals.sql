-- Baseline forecast per origin region, destination region and day (hubs resolved by name or code).
WITH lookup AS (
    SELECT l.hub_text, h.region FROM (
        SELECT hub_text, min(hub_id) AS hub_id FROM (
            SELECT hub_name AS hub_text, hub_id FROM transfer_hubs
            UNION ALL SELECT hub_code, hub_id FROM transfer_hubs) GROUP BY hub_text) l
    JOIN transfer_hubs h ON h.hub_id = l.hub_id
)
SELECT o.region AS origin_region, d.region AS destination_region, b.day,
       sum(b.forecast) AS total_forecast, count(*) AS routes
FROM baseline b
LEFT JOIN lookup o ON o.hub_text = b.origin
LEFT JOIN lookup d ON d.hub_text = b.destination
GROUP BY o.region, d.region, b.day
