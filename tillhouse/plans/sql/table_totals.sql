-- The rows of each main table, and the sum of the finite values of its main figure.
WITH figures (layer, table_name, amounts) AS (
    SELECT 'bronze', 'pos', list(total_amount) FROM pos_raw
    UNION ALL SELECT 'bronze', 'iot', list(0) FROM iot_raw
    UNION ALL SELECT 'bronze', 'erp', list(quantity_received) FROM erp_raw
    UNION ALL SELECT 'silver', 'pos', list(total_amount) FROM {pos_silver_merge}
    UNION ALL SELECT 'silver', 'iot', list(sensor_value) FROM {sensor_silver_merge}
    UNION ALL SELECT 'silver', 'erp', list(quantity_received) FROM {erp_silver_merge}
    UNION ALL SELECT 'gold', 'daily_sales', list(total_revenue_generated) FROM {daily_sales_fact}
    UNION ALL SELECT 'gold', 'gross_margin', list(total_cost_generated) FROM {gross_margin_fact}
    UNION ALL SELECT 'gold', 'sensor_pivot', list(avg_power) FROM {sensor_daily_pivot}
)
SELECT layer, table_name, coalesce(len(amounts), 0) AS row_count,
    list_sum([amount FOR amount IN amounts IF isfinite(amount)]) AS total
FROM figures
