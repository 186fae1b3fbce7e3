SELECT *, count(*) OVER event AS copies, count(DISTINCT raw_payload) OVER event > 1 AS conflicting
FROM iot_raw
WHERE event_id IS NOT NULL
WINDOW event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at, source_file, raw_payload, event_type NULLS FIRST, store_id NULLS FIRST,
        store_name NULLS FIRST, events_ts NULLS FIRST, device_id NULLS FIRST
) = 1
