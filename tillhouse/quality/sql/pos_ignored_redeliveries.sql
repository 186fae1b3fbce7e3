WITH sales AS (
    SELECT *, min(load_ts) OVER (PARTITION BY transaction_id) AS kept_load_ts,
        time_bucket(INTERVAL 2 MINUTE, load_ts) <= kept_load_ts AS is_kept,
        json_array(store_id, store_name, store_city, store_region, cashier_id, customer_id,
            transaction_date, transaction_time, product_sku, product_name, category, subcategory,
            quantity, unit_price, discount_pct, total_amount, payment_method, loyalty_points
        )::VARCHAR AS content
    FROM pos_raw
    WHERE transaction_id IS NOT NULL
), kept AS (
    FROM sales WHERE is_kept
)
SELECT transaction_id, product_sku, quantity, total_amount, source_file, load_ts, kept_load_ts,
    CASE
        WHEN EXISTS (FROM kept k WHERE k.transaction_id = s.transaction_id AND k.content = s.content)
            THEN 'copy'
        WHEN EXISTS (
            FROM kept k
            WHERE k.transaction_id = s.transaction_id
                AND k.product_sku IS NOT DISTINCT FROM s.product_sku
        ) THEN 'correction'
        ELSE 'new_line'
    END AS loss_kind
FROM sales s
WHERE NOT is_kept
