-- Cleaned hub texts that name no hub of the master data.
WITH v AS (
    SELECT trim(origin_hub, ws.chars) AS hub_text, 1 AS is_origin FROM desi_records, ws WHERE origin_hub IS NOT NULL
    UNION ALL
    SELECT trim(destination_hub, ws.chars), 0 FROM desi_records, ws WHERE destination_hub IS NOT NULL
)
SELECT hub_text, count(*) AS occurrences, sum(is_origin) AS as_origin FROM v
WHERE hub_text NOT IN (SELECT hub_name FROM transfer_hubs UNION SELECT hub_code FROM transfer_hubs)
GROUP BY hub_text
