WITH versions AS (
    SELECT order_id, lower(trim(order_status)) AS status, load_time,
        row_number() OVER (PARTITION BY order_id ORDER BY load_time, source_file, row_no) AS n
    FROM erp_raw
    WHERE order_id IS NOT NULL
), periods AS (
    SELECT order_id, status, min(n) AS n, min(load_time) AS valid_from, count(*) AS source_rows
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY order_id, status ORDER BY n) AS run
        FROM versions
    )
    GROUP BY order_id, status, run
)
SELECT order_id, (row_number() OVER history)::INT AS period_no, status AS order_status, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current, source_rows
FROM periods
WINDOW history AS (PARTITION BY order_id ORDER BY n)
