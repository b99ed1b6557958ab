-- Baseline forecast rows on days after the origin or destination hub closed.
WITH lookup AS (
    SELECT l.hub_text, h.closed_on FROM (
        SELECT hub_text, min(hub_id) AS hub_id FROM (
            SELECT hub_name AS hub_text, hub_id FROM transfer_hubs
            UNION ALL SELECT hub_code, hub_id FROM transfer_hubs) GROUP BY hub_text) l
    JOIN transfer_hubs h ON h.hub_id = l.hub_id
)
SELECT b.origin, b.destination, b.day, b.forecast, o.closed_on AS origin_closed_on, d.closed_on AS destination_closed_on
FROM baseline b
LEFT JOIN lookup o ON o.hub_text = b.origin
LEFT JOIN lookup d ON d.hub_text = b.destination
WHERE (o.closed_on IS NOT NULL AND b.day > o.closed_on) OR (d.closed_on IS NOT NULL AND b.day > d.closed_on)
