WITH target AS {erp_silver_merge},
deciding AS (
    SELECT * FROM erp_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT * FROM target ANTI JOIN deciding USING (order_id)
UNION ALL BY NAME
SELECT t.* EXCLUDE (order_status, quantity_received, actual_delivery, is_late),
    d.order_status, d.quantity_received, d.actual_delivery, d.is_late
FROM target t JOIN deciding d ON t.order_id = d.order_id
WHERE d.change_action <> 'DELETE' OR d.is_update
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_action, is_update)
FROM erp_changes ANTI JOIN target USING (order_id)
WHERE change_action = 'INSERT' AND NOT is_update
