WITH sides AS (
    SELECT store_id, category, line_total, true AS is_sale FROM {pos_silver_merge}
    UNION ALL SELECT store_id, category, NULL, false FROM {erp_silver_merge}
)
SELECT lower(store_id) AS store_key, lower(category) AS category_key,
    count(*) FILTER (is_sale) AS sale_rows,
    count(*) FILTER (NOT is_sale) AS order_rows,
    coalesce(sum(line_total), 0) AS revenue,
    count(DISTINCT (store_id, category)) FILTER (NOT is_sale) AS cost_spellings,
    CASE WHEN store_key IS NULL OR category_key IS NULL THEN 'null_key'
        WHEN order_rows = 0 THEN 'no_cost' WHEN sale_rows = 0 THEN 'no_sales'
        WHEN cost_spellings > 1 THEN 'repeated' ELSE 'matched' END AS status
FROM sides
GROUP BY store_key, category_key
