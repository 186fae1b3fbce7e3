SELECT product_sku, min(product_name) AS product_name, sum(cents)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers,
    rank() OVER (ORDER BY sum(cents) DESC) AS revenue_rank,
    sum(sum(cents)) OVER (ORDER BY sum(cents) DESC) / nullif(sum(sum(cents)) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM {sales_in_cents}
WHERE product_sku IS NOT NULL
GROUP BY product_sku
