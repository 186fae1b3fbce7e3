WITH judged AS (
    SELECT *, actual_delivery IS NOT NULL AS delivered,
        delivered AND quantity_ordered IS NOT NULL AND quantity_received IS NOT NULL AS counted
    FROM {erp_silver_merge}
)
SELECT supplier_id, count(*) AS order_rows, coalesce(sum(total_cost), 0) AS spend,
    count(actual_delivery) AS delivered_rows,
    avg(is_late::INT) FILTER (delivered) AS late_rate,
    sum(quantity_received) FILTER (counted) / nullif(sum(quantity_ordered) FILTER (counted), 0)
        AS fill_rate,
    median((actual_delivery - order_date::DATE)::DOUBLE) AS median_delivery_days
FROM judged
GROUP BY supplier_id
