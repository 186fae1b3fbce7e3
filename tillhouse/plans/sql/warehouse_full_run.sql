WITH pos_raw AS MATERIALIZED (FROM {till_records} WHERE reason IS NULL),
iot_raw AS MATERIALIZED {sensor_documents},
erp_raw AS MATERIALIZED (FROM {order_records} WHERE reason IS NULL)
SELECT 'bronze' AS layer, 'pos' AS table_name, count(*) AS row_count FROM pos_raw
UNION ALL SELECT 'bronze', 'iot_documents', count(*) FROM iot_raw
UNION ALL SELECT 'bronze', 'iot', count(*) FROM iot_raw
UNION ALL SELECT 'bronze', 'erp', count(*) FROM erp_raw
UNION ALL SELECT 'silver', 'pos', count(*) FROM {pos_silver_merge}
UNION ALL SELECT 'silver', 'iot', count(*) FROM {sensor_silver_merge}
UNION ALL SELECT 'silver', 'erp', count(*) FROM {erp_silver_merge}
UNION ALL SELECT 'gold', 'daily_sales', count(*) FROM {daily_sales_fact}
UNION ALL SELECT 'gold', 'gross_margin', count(*) FROM {gross_margin_fact}
UNION ALL SELECT 'gold', 'sensor_pivot', count(*) FROM {sensor_daily_pivot}
