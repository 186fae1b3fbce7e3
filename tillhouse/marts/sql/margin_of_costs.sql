-- Sales groups set against a table `costs`, whose `padding` says which characters matching ignores.
WITH sold AS (
    SELECT store_id, store_name, category, sum(line_total) AS revenue,
        sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers
    FROM {pos_silver_merge}
    GROUP BY ALL
)
SELECT costs.store_id, store_name, costs.category,
    revenue AS total_revenue_generated,
    units * cost AS total_cost_generated,
    revenue - units * cost AS gross_profit_margin,
    100 * (revenue - units * cost) / nullif(revenue, 0) AS gross_margin_percentage,
    units AS number_of_units_sold,
    customers AS unique_customer_id
FROM sold JOIN costs
    ON trim(lower(sold.store_id), padding) = trim(lower(costs.store_id), padding)
    AND trim(lower(sold.category), padding) = trim(lower(costs.category), padding)
