SELECT CASE grouping(store_region, store_city, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'chain' END AS grain,
    store_region, store_city, store_id,
    coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) AS sale_rows, count(DISTINCT customer_id) AS customers
FROM {pos_silver_merge}
GROUP BY ROLLUP (store_region, store_city, store_id)
