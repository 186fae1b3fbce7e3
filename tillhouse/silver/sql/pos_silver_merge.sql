SELECT * FROM {cleaned_sales}
QUALIFY transaction_id IS NULL
    OR rank() OVER (PARTITION BY transaction_id ORDER BY time_bucket(INTERVAL 2 MINUTE, load_ts)) = 1
