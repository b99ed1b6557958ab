-- Hub-days whose inbound plus outbound baseline forecast exceeds the capacity of the hub's lines.
SELECT h.hub_id, h.hub_name, l.day, l.inbound, l.outbound, c.capacity
FROM (
    SELECT k.hub_id, s.day, sum(s.inbound) AS inbound, sum(s.outbound) AS outbound
    FROM (
        SELECT destination AS hub, day, forecast AS inbound, 0.0e0 AS outbound FROM baseline
        UNION ALL
        SELECT origin, day, 0.0e0, forecast FROM baseline
    ) s
    JOIN (
        SELECT hub, min(hub_id) AS hub_id
        FROM (SELECT hub_name AS hub, hub_id FROM transfer_hubs UNION ALL SELECT hub_code, hub_id FROM transfer_hubs)
        GROUP BY hub
    ) k ON k.hub = s.hub
    GROUP BY k.hub_id, s.day
) l
JOIN (SELECT hub_id, sum(daily_capacity) AS capacity FROM hub_lines GROUP BY hub_id) c ON c.hub_id = l.hub_id
JOIN transfer_hubs h ON h.hub_id = l.hub_id
WHERE l.inbound + l.outbound > c.capacity
