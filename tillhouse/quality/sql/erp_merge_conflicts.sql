SELECT order_id, time_bucket(INTERVAL 2 MINUTE, load_time) AS batch_start, count(*) AS row_count,
    count(DISTINCT (order_status, quantity_received, actual_delivery, is_late)) AS variants,
    if(row_number() OVER (PARTITION BY order_id ORDER BY batch_start) = 1,
        'duplicate_insert', 'ambiguous_update') AS conflict_kind
FROM erp_raw
WHERE order_id IS NOT NULL
GROUP BY order_id, batch_start
QUALIFY row_count > 1
