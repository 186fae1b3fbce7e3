SELECT coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS total_units,
    count(*) AS sale_rows,
    count(DISTINCT transaction_id) + count(*) - count(transaction_id) AS total_orders,
    total_revenue / nullif(total_orders, 0) AS average_order_value,
    count(DISTINCT customer_id) AS customers
FROM {pos_silver_merge}
