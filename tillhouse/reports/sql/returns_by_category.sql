WITH delivered AS (
    SELECT * FROM pos_raw
    QUALIFY transaction_id IS NULL OR rank() OVER (
        PARTITION BY transaction_id ORDER BY time_bucket(INTERVAL 2 MINUTE, load_ts)
    ) = 1
), totals AS (
    SELECT upper(trim(store_id)) AS store_id, upper(category) AS category,
        coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
        coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
        count(*) FILTER (quantity < 0) AS return_rows,
        coalesce(sum(-total_amount) FILTER (quantity < 0), 0) AS refunded
    FROM delivered
    GROUP BY 1, 2
)
SELECT *, units_returned / nullif(units_sold, 0) AS return_rate FROM totals
