WITH sold AS (
    SELECT product_sku, transaction_date, sum(quantity)::BIGINT AS units,
        coalesce(sum(line_total), 0) AS revenue
    FROM {pos_silver_merge}
    WHERE product_sku IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), costs AS (
    SELECT product_sku, order_date::DATE AS cost_date, avg(unit_cost) AS unit_cost
    FROM {erp_silver_merge}
    WHERE unit_cost > 0 AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT sold.*, cost_date, unit_cost, revenue - units * unit_cost AS margin
FROM sold ASOF LEFT JOIN costs
    ON sold.product_sku = costs.product_sku AND transaction_date >= cost_date
