WITH waiting AS (
    SELECT 'pos' AS feed, source_file FROM pos_files
    UNION SELECT 'iot', source_file FROM iot_files
    UNION SELECT 'erp', source_file FROM erp_exports
), offered AS (
    SELECT feed, source_file, count(*) AS accepted FROM (
        SELECT 'pos' AS feed, source_file FROM {till_records} WHERE reason IS NULL
        UNION ALL SELECT 'iot', source_file FROM {sensor_documents}
        UNION ALL SELECT 'erp', source_file FROM {order_records} WHERE reason IS NULL
    ) GROUP BY ALL
), known AS (
    SELECT feed, source_file, count(*) AS held FROM {bronze_rows} GROUP BY ALL
)
SELECT feed, source_file,
    if(held IS NULL, 'loaded', 'skipped') AS outcome,
    if(held IS NULL, coalesce(accepted, 0), 0) AS rows_added,
    coalesce(held, accepted, 0) AS bronze_rows
FROM waiting LEFT JOIN offered USING (feed, source_file) LEFT JOIN known USING (feed, source_file)
