-- Routes padded with zero-demand calendar days from before their later hub opened.
WITH lookup AS (
    SELECT l.hub_text, h.opened_on FROM (
        SELECT hub_text, min(hub_id) AS hub_id FROM (
            SELECT hub_name AS hub_text, hub_id FROM transfer_hubs
            UNION ALL SELECT hub_code, hub_id FROM transfer_hubs) GROUP BY hub_text) l
    JOIN transfer_hubs h ON h.hub_id = l.hub_id
),
opening AS (
    SELECT r.origin, r.destination,
           CASE WHEN o.opened_on IS NULL THEN d.opened_on
                WHEN d.opened_on IS NULL THEN o.opened_on
                ELSE greatest(o.opened_on, d.opened_on) END AS opened_on
    FROM route_keys r
    LEFT JOIN lookup o ON o.hub_text = r.origin
    LEFT JOIN lookup d ON d.hub_text = r.destination
),
gaps AS (
    SELECT p.origin, p.destination, p.opened_on, b.days AS calendar_days,
           CAST(least(greatest(datediff('day', b.first_day, p.opened_on), 0), b.days) AS INTEGER) AS days_before_opening,
           (SELECT count(*) FROM daily x
             WHERE x.origin = p.origin AND x.destination = p.destination AND x.day < p.opened_on) AS dated_before
    FROM opening p, bounds b
    WHERE p.opened_on IS NOT NULL
)
SELECT origin, destination, opened_on, calendar_days, days_before_opening,
       CAST(days_before_opening - dated_before AS INTEGER) AS padded_days,
       (days_before_opening - dated_before) / calendar_days AS padded_share
FROM gaps WHERE days_before_opening > 0
