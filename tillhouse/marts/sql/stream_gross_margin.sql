WITH sold AS (
    SELECT lower(store_id) AS store_key, lower(category) AS category_key,
        sum(line_total) AS revenue, sum(quantity)::BIGINT AS units
    FROM {pos_silver_merge}
    GROUP BY ALL
), bought AS (
    SELECT lower(store_id) AS store_key, lower(category) AS category_key,
        avg(total_cost / nullif(quantity_received, 0)) AS per_item_cost
    FROM {erp_silver_merge}
    GROUP BY ALL
)
SELECT *, revenue - units * per_item_cost AS margin, 100 * margin / nullif(revenue, 0) AS margin_pct
FROM sold JOIN bought USING (store_key, category_key)
