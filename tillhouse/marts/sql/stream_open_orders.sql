SELECT warehouse_id, supplier_id,
    count(*) AS open_orders,
    count(*) FILTER (lower(trim(order_status)) = 'delayed') AS delayed_orders,
    coalesce(sum(quantity_ordered), 0)::BIGINT AS open_units,
    coalesce(sum(total_cost), 0) AS open_cost,
    min(order_date) AS oldest_order
FROM {erp_silver_merge}
WHERE lower(trim(order_status)) IN ('pending', 'shipped', 'delayed')
GROUP BY ALL
