-- Every row of iot_raw, with its device metadata and its readings as a list.
WITH documents AS (
    SELECT *, try_cast(raw_payload AS JSON) AS doc FROM iot_raw
), numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '[-+.eE\d]+')
            THEN try_cast(round(try_cast(t AS DOUBLE)) AS INT) END
        FOR t IN [doc ->> '$.metadata.battery_pct', doc ->> '$.metadata.store_floor']
    ] AS levels
    FROM documents
)
SELECT * EXCLUDE (levels),
    doc ->> '$.metadata.firmware' AS firmware,
    levels[1] AS battery_pct,
    levels[2] AS store_floor_sensor,
    json_extract(doc, '$.readings[*]') AS readings
FROM numbers
