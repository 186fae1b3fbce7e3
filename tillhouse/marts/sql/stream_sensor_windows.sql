WITH copies AS (
    SELECT *, unnest([0, 6, 12, 18]) AS hours_back
    FROM {sensor_silver_merge}
    WHERE events_ts IS NOT NULL AND sensor IS NOT NULL AND sensor_value IS NOT NULL
)
SELECT time_bucket(INTERVAL 6 HOUR, events_ts) - to_hours(hours_back) AS window_start,
    store_id, sensor, count(*) AS readings, avg(sensor_value) AS avg_value,
    min(sensor_value) AS min_value, max(sensor_value) AS max_value
FROM copies
GROUP BY ALL
