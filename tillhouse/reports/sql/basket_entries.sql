-- The distinct products of each numbered basket.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_date) AS basket,
    product_sku
FROM {pos_silver_merge}
WHERE quantity > 0 AND customer_id IS NOT NULL AND store_id IS NOT NULL
    AND transaction_date IS NOT NULL AND product_sku IS NOT NULL
