-- Defective records, one row per record, with the first defect that applies.
SELECT DISTINCT record_id,
       CASE WHEN origin_hub IS NULL OR destination_hub IS NULL THEN 'missing_hub'
            WHEN ship_date IS NULL THEN 'missing_day'
            ELSE 'bad_demand' END AS reason
FROM desi_records
WHERE origin_hub IS NULL OR destination_hub IS NULL OR ship_date IS NULL OR total_desi IS NULL
   OR NOT regexp_full_match(total_desi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
