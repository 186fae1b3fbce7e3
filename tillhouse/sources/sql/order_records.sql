-- Every exported purchase order, typed, with the reason why it is rejected, if any.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(order_date AS TIMESTAMP) END AS placed,
        CASE WHEN regexp_full_match(expected_delivery, '\d{4}-\d\d-\d\d')
            THEN try_cast(expected_delivery AS DATE) END AS expected,
        CASE WHEN regexp_full_match(actual_delivery, '\d{4}-\d\d-\d\d')
            THEN try_cast(actual_delivery AS DATE) END AS delivered,
        try_cast(quantity_ordered AS INT) AS ordered,
        try_cast(round(quantity_received) AS INT) AS received,
        try_cast(lead_time_days AS INT) AS lead_days
    FROM erp_exports
)
SELECT order_id, placed AS order_date, store_id, store_city, supplier_id, supplier_name,
    supplier_city, product_sku, category, ordered AS quantity_ordered, received AS quantity_received,
    unit_cost::DOUBLE AS unit_cost, total_cost, order_status, expected AS expected_delivery,
    delivered AS actual_delivery, warehouse_id, lead_days AS lead_time_days, is_late, source_file,
    landed_at AS load_time, row_no,
    CASE
        WHEN greatest(length(order_id), length(store_id)) > 20
            OR greatest(length(supplier_id), length(warehouse_id)) > 25
            OR length(order_status) > 30
            OR greatest(length(store_city), length(supplier_city), length(product_sku)) > 50
            OR length(category) > 60
            OR length(supplier_name) > 150 THEN 'too_long'
        WHEN list_count([t.order_date, t.expected_delivery, t.actual_delivery])
                > list_count([placed, expected, delivered])
            OR list_count([t.quantity_ordered, t.quantity_received, t.lead_time_days])
                > list_count([ordered, received, lead_days]) THEN 'bad_value'
    END AS reason
FROM typed t
