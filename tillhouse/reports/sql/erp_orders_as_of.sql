WITH finished AS (
    SELECT * FROM erp_raw
    QUALIFY time_bucket(INTERVAL 2 MINUTE, load_time) + INTERVAL 2 MINUTE
        <= max(load_time) OVER () - INTERVAL 10 DAY
)
SELECT * FROM (WITH erp_raw AS (FROM finished) FROM {erp_silver_merge})
