SELECT upper(store_id) AS store_id,
    first(store_name ORDER BY transaction_date DESC, store_name DESC)
        FILTER (store_name IS NOT NULL) AS store_name,
    sum(cents)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT transaction_date) AS trading_days,
    revenue / nullif(trading_days, 0) AS revenue_per_day,
    rank() OVER (ORDER BY sum(cents) DESC) AS revenue_rank
FROM {sales_in_cents}
WHERE store_id IS NOT NULL
GROUP BY upper(store_id)
