-- Defect counts over the raw history rows.
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE origin_hub IS NULL OR destination_hub IS NULL) AS missing_hub_rows,
       count(*) FILTER (WHERE (origin_hub IS NOT NULL AND trim(origin_hub, ws.chars) <> origin_hub)
                           OR (destination_hub IS NOT NULL AND trim(destination_hub, ws.chars) <> destination_hub))
           AS padded_hub_rows,
       count(*) FILTER (WHERE ship_date IS NULL) AS missing_day_rows,
       count(*) FILTER (WHERE total_desi IS NULL) AS null_demand_rows,
       count(*) FILTER (WHERE total_desi IS NOT NULL
                          AND NOT regexp_full_match(total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           AS unreadable_demand_rows,
       count(*) FILTER (WHERE regexp_full_match(total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                          AND TRY_CAST(total_desi AS DOUBLE) < 0) AS negative_demand_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM desi_records)) AS repeated_rows
FROM desi_records, ws
