-- The id and provenance of every row of the three Bronze tables.
SELECT 'pos' AS feed, transaction_id AS record_id, source_file, load_ts AS loaded_at FROM pos_raw
UNION ALL SELECT 'iot', event_id, source_file, loaded_at FROM iot_raw
UNION ALL SELECT 'erp', order_id, source_file, load_time FROM erp_raw
