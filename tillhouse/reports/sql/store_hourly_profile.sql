WITH sales AS (
    SELECT upper(trim(store_id)) AS store_id, isodow(transactions_ts)::INT AS weekday,
        hour(transactions_ts)::INT AS hour, transaction_date, total_amount
    FROM {pos_silver_merge}
    WHERE store_id IS NOT NULL AND transactions_ts IS NOT NULL
), open_days AS (
    SELECT store_id, weekday, count(DISTINCT transaction_date) AS trading_days FROM sales GROUP BY ALL
)
SELECT store_id, weekday, hour, trading_days, count(*) / trading_days AS sale_rows_per_day,
    coalesce(sum(total_amount), 0) / trading_days AS revenue_per_day
FROM sales JOIN open_days USING (store_id, weekday)
GROUP BY store_id, weekday, hour, trading_days
