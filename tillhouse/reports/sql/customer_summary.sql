SELECT customer_id, count(*) AS sale_rows, coalesce(sum(total_amount), 0) AS spend,
    sum(quantity)::BIGINT AS units, coalesce(sum(loyalty_points), 0)::BIGINT AS loyalty_points,
    count(DISTINCT transaction_date) AS shopping_days, count(DISTINCT store_id) AS stores,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    first(category ORDER BY category_rows DESC, category) AS favourite_category
FROM (
    SELECT *, count(category) OVER (PARTITION BY customer_id, category) AS category_rows
    FROM {pos_silver_merge}
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
