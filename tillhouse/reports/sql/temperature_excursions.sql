WITH observed AS (
    SELECT device_id, events_ts, max(sensor_value) AS celsius
    FROM {sensor_silver_merge}
    WHERE sensor = 'temp_c' AND device_id IS NOT NULL AND events_ts IS NOT NULL
    GROUP BY ALL
)
SELECT warm.device_id, min(warm.events_ts) AS started_at, max(warm.events_ts) AS last_warm_at,
    cold.events_ts AS recovered_at, count(*) AS observations, max(warm.celsius) AS peak_temp
FROM (FROM observed WHERE celsius > 8) warm
ASOF LEFT JOIN (FROM observed WHERE celsius <= 8) cold
    ON warm.device_id = cold.device_id AND warm.events_ts < cold.events_ts
GROUP BY warm.device_id, cold.events_ts
