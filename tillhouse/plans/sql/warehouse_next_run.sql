-- New rows are moved ten thousand years on, so that their batches follow all old ones.
WITH all_sales AS MATERIALIZED (
    FROM pos_raw UNION ALL BY NAME
    SELECT * EXCLUDE (record_no, reason) REPLACE (load_ts + INTERVAL 3652425 DAY AS load_ts)
    FROM {till_records} ANTI JOIN pos_raw USING (source_file) WHERE reason IS NULL
), all_events AS MATERIALIZED (
    FROM iot_raw UNION ALL BY NAME
    SELECT * REPLACE (loaded_at + INTERVAL 3652425 DAY AS loaded_at)
    FROM {sensor_documents} ANTI JOIN iot_raw USING (source_file)
), all_orders AS MATERIALIZED (
    FROM erp_raw UNION ALL BY NAME
    SELECT * EXCLUDE (reason) REPLACE (load_time + INTERVAL 3652425 DAY AS load_time)
    FROM {order_records} ANTI JOIN erp_raw USING (source_file) WHERE reason IS NULL
), afterwards AS (
    WITH pos_raw AS (FROM all_sales), iot_raw AS (FROM all_events), erp_raw AS (FROM all_orders)
    FROM {table_totals}
)
SELECT layer, table_name, earlier.row_count AS rows_before, afterwards.row_count AS rows_after,
    coalesce(afterwards.total, 0) AS total_after
FROM {table_totals} earlier JOIN afterwards USING (layer, table_name)
