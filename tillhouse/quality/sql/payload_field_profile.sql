WITH RECURSIVE nested(document_no, loaded_at, field_path, content) AS (
    SELECT row_number() OVER (), loaded_at, '$', try_cast(raw_payload AS JSON) FROM iot_raw
    UNION ALL
    SELECT document_no, loaded_at,
        field_path || coalesce('.' || unnest(json_keys(content)), '[]'),
        unnest(json_extract(content, '$.*') || json_extract(content, '$[*]'))
    FROM nested
    WHERE json_type(content) IN ('OBJECT', 'ARRAY')
)
SELECT field_path,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT document_no) AS documents,
    min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM nested
WHERE field_path <> '$'
GROUP BY ALL
