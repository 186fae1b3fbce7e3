WITH visits AS (
    SELECT upper(store_id) AS store_id, events_ts::DATE AS report_date, sum(sensor_value) AS footfall
    FROM {sensor_silver_merge}
    WHERE sensor = 'footfall' AND sensor_value IS NOT NULL
        AND store_id IS NOT NULL AND events_ts IS NOT NULL
    GROUP BY ALL
), takings AS (
    SELECT upper(store_id) AS store_id, transaction_date AS report_date,
        count(DISTINCT transaction_id) AS ids, sum(total_amount) AS amount
    FROM {pos_silver_merge}
    GROUP BY ALL
)
SELECT store_id, report_date, footfall,
    coalesce(ids, 0) AS transactions,
    coalesce(amount, 0) AS revenue,
    CASE WHEN footfall > 0 THEN transactions / footfall END AS conversion,
    CASE WHEN footfall > 0 THEN revenue / footfall END AS revenue_per_visitor
FROM visits LEFT JOIN takings USING (store_id, report_date)
