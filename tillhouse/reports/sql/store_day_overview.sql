WITH sold AS (
    SELECT upper(trim(store_id)) AS store_id, transaction_date AS report_date,
        sum(total_amount) AS amount, sum(quantity) AS sold_units
    FROM {pos_silver_merge}
    GROUP BY ALL
), delivered AS (
    SELECT upper(trim(store_id)) AS store_id, actual_delivery AS report_date,
        count(*) AS arrivals, sum(quantity_received) AS received
    FROM {erp_silver_merge}
    GROUP BY ALL
), sensed AS (
    SELECT upper(trim(store_id)) AS store_id, events_ts::DATE AS report_date,
        sum(sensor_value) FILTER (sensor = 'footfall') AS footfall,
        avg(sensor_value) FILTER (sensor = 'power_kw') AS avg_power
    FROM {sensor_silver_merge}
    GROUP BY ALL
)
SELECT store_id, report_date, coalesce(amount, 0) AS revenue,
    coalesce(sold_units, 0)::BIGINT AS units_sold, coalesce(arrivals, 0) AS deliveries,
    coalesce(received, 0)::BIGINT AS units_received, footfall, avg_power
FROM sold
FULL JOIN delivered USING (store_id, report_date)
FULL JOIN sensed USING (store_id, report_date)
WHERE store_id IS NOT NULL AND report_date IS NOT NULL
