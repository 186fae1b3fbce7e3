WITH facts (id, day, a, b, c, d) AS (
    SELECT product_sku, transaction_date, product_name, category, subcategory, nullif(unit_price, 0)
    FROM {pos_silver_merge}
)
SELECT * RENAME (
    id AS product_sku, a AS product_name, b AS category, c AS subcategory, d AS unit_price
)
FROM {attribute_history}
