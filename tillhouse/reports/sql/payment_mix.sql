SELECT store_id, payment_method, count(*) AS sale_rows, coalesce(sum(total_amount), 0) AS revenue,
    avg(total_amount) AS average_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS row_share
FROM {pos_silver_merge}
GROUP BY store_id, payment_method
