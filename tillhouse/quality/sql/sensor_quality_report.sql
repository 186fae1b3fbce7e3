WITH events AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(event_id) AS missing_id,
        count(*) FILTER (copies > 1) AS repeated_id,
        count(*) - count(events_ts) AS missing_timestamp,
        count(*) - count(*) FILTER (json_type(doc, '$.metadata') = 'OBJECT') AS missing_metadata,
        count(*) - count(*) FILTER (len(readings) > 0) AS no_readings
    FROM (SELECT *, count(event_id) OVER (PARTITION BY event_id) AS copies FROM {parsed_events})
), elements AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(sensor) AS missing_sensor,
        count(*) FILTER (
            sensor NOT IN ('footfall', 'weight_kg', 'temp_c', 'power_kw', 'humidity_pct')
        ) AS unlisted_sensor,
        count(*) - count(value_text) AS missing_value,
        count(value_text) - count(sensor_value) AS bad_value
    FROM {flattened_events}
)
SELECT * FROM (UNPIVOT events ON * EXCLUDE (rows_checked) INTO NAME rule_name VALUE rows_failed)
UNION ALL
SELECT * FROM (UNPIVOT elements ON * EXCLUDE (rows_checked) INTO NAME rule_name VALUE rows_failed)
