WITH target AS {sensor_silver_merge},
changes AS (WITH iot_raw AS (FROM iot_changes) FROM {flattened_events}),
remaining AS (
    SELECT * FROM target
    ANTI JOIN (FROM changes WHERE change_action = 'DELETE' AND NOT is_update) USING (event_id)
), corrections AS (
    SELECT * FROM changes
    WHERE change_action = 'INSERT' AND is_update
    QUALIFY row_number() OVER (
        PARTITION BY event_id, sensor ORDER BY change_id DESC, reading_no DESC
    ) = 1
), written AS (
    SELECT c.* FROM corrections c JOIN remaining r ON c.event_id = r.event_id AND c.sensor = r.sensor
    UNION ALL BY NAME
    SELECT * FROM changes ANTI JOIN target USING (event_id)
    WHERE change_action = 'INSERT' AND NOT is_update
)
SELECT * FROM remaining ANTI JOIN corrections USING (event_id, sensor)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_action, is_update, reading_no, value_text) FROM written
