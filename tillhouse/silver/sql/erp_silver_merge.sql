WITH versions AS (
    SELECT *,
        dense_rank() OVER (
            PARTITION BY order_id ORDER BY time_bucket(INTERVAL 2 MINUTE, load_time)
        ) AS batch
    FROM erp_raw
), updates AS (
    SELECT * FROM versions
    WHERE batch > 1
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY load_time DESC, source_file DESC, row_no DESC
    ) = 1
)
SELECT v.* EXCLUDE (batch, row_no) REPLACE (
    if(u.batch IS NULL, v.order_status, u.order_status) AS order_status,
    if(u.batch IS NULL, v.quantity_received, u.quantity_received) AS quantity_received,
    if(u.batch IS NULL, v.actual_delivery, u.actual_delivery) AS actual_delivery,
    if(u.batch IS NULL, v.is_late, u.is_late) AS is_late
)
FROM versions v LEFT JOIN updates u ON v.order_id = u.order_id
WHERE v.batch = 1 OR v.order_id IS NULL
