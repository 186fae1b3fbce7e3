WITH days AS (
    SELECT store_id, transaction_date AS day, coalesce(sum(total_amount), 0) AS revenue
    FROM {pos_silver_merge}
    GROUP BY ALL
)
SELECT d.store_id, d.day AS report_date, d.revenue,
    sum(o.revenue) FILTER (o.day > d.day - 7) AS revenue_7d,
    sum(o.revenue) FILTER (o.day >= date_trunc('month', d.day)) AS month_to_date,
    sum(o.revenue) FILTER (o.day = d.day - 7) AS revenue_week_before
FROM days d JOIN days o ON d.store_id = o.store_id AND o.day <= d.day
GROUP BY d.store_id, d.day, d.revenue
