WITH sold AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, product_sku,
        sum(quantity)::BIGINT AS units, coalesce(sum(total_amount), 0) AS revenue
    FROM {pos_silver_merge}
    WHERE store_id IS NOT NULL AND product_sku IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
        PARTITION BY store_id, month_start ORDER BY units DESC, product_sku
    )::INT AS position
FROM sold
QUALIFY position <= 5
