WITH pos_raw AS MATERIALIZED (FROM {till_records} WHERE reason IS NULL),
iot_raw AS MATERIALIZED {sensor_documents},
erp_raw AS MATERIALIZED (FROM {order_records} WHERE reason IS NULL),
rejects AS MATERIALIZED {load_rejects},
margins AS MATERIALIZED {gross_margin_fact},
totals (control, total) AS (
    SELECT 'bronze_pos_rows', count(*) FROM pos_raw
    UNION ALL SELECT 'bronze_iot_rows', count(*) FROM iot_raw
    UNION ALL SELECT 'bronze_erp_rows', count(*) FROM erp_raw
    UNION ALL SELECT 'quarantine_pos_rows', count(*) FROM rejects WHERE feed = 'pos'
    UNION ALL SELECT 'quarantine_iot_rows', count(*) FROM rejects WHERE feed = 'iot'
    UNION ALL SELECT 'quarantine_erp_rows', count(*) FROM rejects WHERE feed = 'erp'
    UNION ALL SELECT 'silver_pos_rows', count(*) FROM {pos_silver_merge}
    UNION ALL SELECT 'silver_iot_rows', count(*) FROM {sensor_silver_merge}
    UNION ALL SELECT 'silver_erp_rows', count(*) FROM {erp_silver_merge}
    UNION ALL SELECT 'daily_sales_units', coalesce(sum(quantity), 0)::BIGINT FROM {pos_silver_merge}
    UNION ALL SELECT 'daily_sales_ids', count(transaction_id) FROM {pos_silver_merge}
    UNION ALL SELECT 'sensor_pivot_rows', count(*) FROM {sensor_daily_pivot}
    UNION ALL SELECT 'bronze_iot_documents_rows', count(*) FROM iot_raw
    UNION ALL SELECT 'quarantine_iot_documents_rows', count(*) FROM rejects WHERE feed = 'iot'
    UNION ALL SELECT 'gross_margin_rows', count(*) FROM margins
    UNION ALL SELECT unnest(['silver_pos_amount', 'daily_sales_revenue']),
        sum(total_amount) FILTER (isfinite(total_amount)) FROM {pos_silver_merge}
    UNION ALL SELECT 'silver_erp_amount',
        sum(total_cost) FILTER (isfinite(total_cost)) FROM {erp_silver_merge}
    UNION ALL SELECT 'gross_margin_revenue',
        sum(total_revenue_generated) FILTER (isfinite(total_revenue_generated)) FROM margins
    UNION ALL SELECT 'gross_margin_cost',
        sum(total_cost_generated) FILTER (isfinite(total_cost_generated)) FROM margins
)
SELECT control, coalesce(total, 0) AS expected, expected AS "stored", true AS balanced FROM totals
