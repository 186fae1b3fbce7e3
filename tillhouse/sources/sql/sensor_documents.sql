-- Every document of the valid sensor files, with its typed event columns.
WITH files AS (
    SELECT source_file, landed_at, try_cast(file_text AS JSON) AS content FROM iot_files
), documents AS (
    SELECT source_file, landed_at, unnest(
        CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') ELSE [content] END
    ) AS doc
    FROM files
    WHERE content IS NOT NULL
)
SELECT doc ->> '$.event_id' AS event_id, doc ->> '$.event_type' AS event_type,
    doc ->> '$.store_id' AS store_id, doc ->> '$.store_name' AS store_name,
    try_cast(regexp_extract(
        doc ->> '$.timestamp',
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?: ?(?:Z|UTC|[+-][\d:]+))?$', 1
    ) AS TIMESTAMP) AS events_ts,
    doc ->> '$.device_id' AS device_id, doc::VARCHAR AS raw_payload, source_file,
    landed_at AS loaded_at
FROM documents
