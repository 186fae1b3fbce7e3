-- Silver sales with their amount as an exact number of cents.
SELECT *, coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(38, 2)), 0) AS cents
FROM {pos_silver_merge}
