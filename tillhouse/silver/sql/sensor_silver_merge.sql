SELECT event_id, event_type, store_id, store_name, events_ts, device_id, firmware, battery_pct,
    store_floor_sensor, sensor, sensor_value, sensor_unit, source_file, loaded_at
FROM {flattened_events}
QUALIFY event_id IS NULL
    OR rank() OVER (PARTITION BY event_id ORDER BY time_bucket(INTERVAL 2 MINUTE, loaded_at)) = 1
