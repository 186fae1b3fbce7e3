-- Every reading of every row of iot_raw.
WITH elements AS (
    SELECT *, unnest(readings) AS reading, generate_subscripts(readings, 1) AS reading_no
    FROM {parsed_events}
), texts AS (
    SELECT *, reading ->> '$.value' AS value_text FROM elements
)
SELECT * EXCLUDE (raw_payload, doc, readings, reading),
    reading ->> '$.sensor' AS sensor,
    CASE WHEN regexp_full_match(value_text, '[-+.eE\d]+') AND isfinite(try_cast(value_text AS DOUBLE))
        THEN try_cast(value_text AS DOUBLE) END AS sensor_value,
    reading ->> '$.unit' AS sensor_unit
FROM texts
