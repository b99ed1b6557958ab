-- Every raw hub spelling with its cleaned text, master hub and number of uses.
WITH v AS (
    SELECT origin_hub AS raw_text FROM desi_records WHERE origin_hub IS NOT NULL
    UNION ALL
    SELECT destination_hub FROM desi_records WHERE destination_hub IS NOT NULL
),
lookup AS (
    SELECT hub_text, min(hub_id) AS hub_id FROM (
        SELECT hub_name AS hub_text, hub_id FROM transfer_hubs
        UNION ALL SELECT hub_code, hub_id FROM transfer_hubs) GROUP BY hub_text
),
counted AS (SELECT raw_text, trim(raw_text, ws.chars) AS clean_text, count(*) AS occurrences FROM v, ws GROUP BY ALL)
SELECT c.raw_text, c.clean_text, l.hub_id, c.occurrences FROM counted c LEFT JOIN lookup l ON l.hub_text = c.clean_text
