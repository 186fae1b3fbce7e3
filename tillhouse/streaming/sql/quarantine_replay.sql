WITH rejects AS MATERIALIZED {load_rejects},
offered AS MATERIALIZED (
    FROM quarantine_repairs SEMI JOIN rejects USING (feed, source_file, record_no)
    WHERE if(feed = 'erp', order_record IS NOT NULL, record_text IS NOT NULL)
), outcomes AS (
    WITH files AS (
        SELECT repair_id::VARCHAR AS source_file, repaired_at AS landed_at, * EXCLUDE (source_file)
        FROM offered
    ), pos_files AS (
        SELECT source_file, landed_at, chr(10) || record_text AS file_text
        FROM files WHERE feed = 'pos' AND NOT regexp_matches(record_text, '[\r\n]')
    ), iot_files AS (
        SELECT source_file, landed_at, record_text AS file_text FROM files WHERE feed = 'iot'
    ), erp_exports AS (
        SELECT source_file, landed_at, record_no AS row_no, order_record.*
        FROM files WHERE feed = 'erp'
    )
    SELECT repair_id, if(t.source_file IS NULL, 'field_count', reason) AS reason, 1 AS added,
        total_amount AS amount
    FROM files LEFT JOIN {till_records} t ON files.source_file = t.source_file WHERE feed = 'pos'
    UNION ALL
    SELECT source_file::BIGINT, if(json_valid(file_text), NULL, 'bad_json'), coalesce(documents, 0), 0
    FROM iot_files LEFT JOIN (
        SELECT source_file, count(*) AS documents FROM {sensor_documents} GROUP BY ALL
    ) USING (source_file)
    UNION ALL
    SELECT source_file::BIGINT, reason, 1, total_cost FROM {order_records}
), deciding AS (
    FROM offered JOIN outcomes USING (repair_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed, source_file, record_no
        ORDER BY if(reason IS NULL, repair_id, NULL), repair_id DESC
    )
)
SELECT feed, source_file, record_no,
    CASE WHEN repair_id IS NULL THEN 'unrepaired' WHEN d.reason IS NULL THEN 'loaded'
        ELSE 'rejected' END AS outcome,
    repair_id, if(repair_id IS NULL, r.reason, d.reason) AS reason,
    if(outcome = 'loaded', added, 0) AS rows_added,
    if(outcome = 'loaded', coalesce(amount, 0), 0) AS amount_added
FROM rejects r LEFT JOIN deciding d USING (feed, source_file, record_no)
