SELECT 'pos' AS feed, source_file, record_no::INT AS record_no, reason
FROM {till_records} WHERE reason IS NOT NULL
UNION ALL
SELECT 'iot', source_file, 0, 'bad_json' FROM iot_files WHERE NOT json_valid(file_text)
UNION ALL
SELECT 'erp', source_file, row_no, reason FROM {order_records} WHERE reason IS NOT NULL
