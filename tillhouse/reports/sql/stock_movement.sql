WITH movements AS (
    SELECT upper(trim(store_id)) AS store_id, product_sku, transaction_date AS movement_date,
        0 AS received, quantity AS sold
    FROM {pos_silver_merge}
    UNION ALL
    SELECT upper(trim(store_id)), product_sku, actual_delivery, coalesce(quantity_received, 0), 0
    FROM {erp_silver_merge}
)
SELECT store_id, product_sku, movement_date,
    sum(received)::BIGINT AS units_received, sum(sold)::BIGINT AS units_sold,
    sum(units_received - units_sold) OVER (
        PARTITION BY store_id, product_sku ORDER BY movement_date
    )::BIGINT AS balance
FROM movements
WHERE store_id IS NOT NULL AND product_sku IS NOT NULL AND movement_date IS NOT NULL
GROUP BY store_id, product_sku, movement_date
