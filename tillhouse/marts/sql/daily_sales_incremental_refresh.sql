-- Loaded all at once, the corrected sales pass through the merge unchanged.
WITH corrected AS {pos_change_merge}
SELECT * FROM (
    WITH pos_raw AS (
        SELECT * EXCLUDE (transactions_ts, line_total) REPLACE (TIMESTAMP 'epoch' AS load_ts)
        FROM corrected
    )
    FROM {daily_sales_fact}
)
