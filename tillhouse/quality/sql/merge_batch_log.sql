WITH offered AS (
    SELECT feed, record_id, time_bucket(INTERVAL 2 MINUTE, loaded_at) AS batch_start FROM (
        SELECT feed, record_id, loaded_at FROM {bronze_rows} WHERE feed <> 'iot'
        UNION ALL SELECT 'iot', event_id, loaded_at FROM {flattened_events}
    )
), judged AS (
    SELECT *, record_id IS NOT NULL
        AND batch_start > min(batch_start) OVER (PARTITION BY feed, record_id) AS is_known
    FROM offered
)
SELECT feed, batch_start, count(*) AS source_rows,
    count(*) FILTER (NOT is_known) AS rows_inserted,
    count(*) FILTER (is_known) AS rows_matched,
    (sum(rows_inserted) OVER (PARTITION BY feed ORDER BY batch_start))::BIGINT AS silver_rows
FROM judged
GROUP BY feed, batch_start
