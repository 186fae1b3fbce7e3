WITH facts (id, day, a, b, c, d) AS (
    SELECT device_id, events_ts::DATE,
        event_type, upper(trim(store_id)), store_floor_sensor, firmware
    FROM {sensor_silver_merge}
)
SELECT * RENAME (
    id AS device_id, a AS event_type, b AS store_id, c AS store_floor_sensor, d AS firmware
)
FROM {attribute_history}
