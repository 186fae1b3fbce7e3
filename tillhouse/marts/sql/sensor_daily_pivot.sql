SELECT events_ts::DATE AS event_date, store_id, store_name,
    avg(sensor_value) FILTER (sensor = 'footfall') AS avg_footfall,
    avg(sensor_value) FILTER (sensor = 'weight_kg') AS avg_weight,
    avg(sensor_value) FILTER (sensor = 'temp_c') AS avg_temp,
    avg(sensor_value) FILTER (sensor = 'power_kw') AS avg_power,
    avg(sensor_value) FILTER (sensor = 'humidity_pct') AS avg_humidity
FROM {sensor_silver_merge}
GROUP BY ALL
