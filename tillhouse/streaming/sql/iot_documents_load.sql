-- raw_col is equal in content only; its spelling is free.
SELECT raw_payload AS raw_col, event_id,
    CASE WHEN json_type(raw_payload, '$.readings') = 'ARRAY'
        THEN json_array_length(raw_payload, '$.readings')::INT END AS reading_count
FROM {sensor_documents}
