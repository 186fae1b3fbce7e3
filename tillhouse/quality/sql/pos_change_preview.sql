WITH known AS (
    SELECT transaction_id, count(*) AS held FROM {pos_silver_merge} GROUP BY ALL
), judged AS (
    SELECT change_id, transaction_id, change_action, is_update, held,
        CASE
            WHEN change_action NOT IN ('INSERT', 'DELETE') THEN 'unknown_action'
            WHEN change_action = 'DELETE' AND is_update THEN 'old_image'
            WHEN change_action = 'INSERT' AND NOT is_update
                THEN if(held IS NULL, 'inserted', 'already_known')
            WHEN held IS NULL THEN 'no_target'
            WHEN change_id < max(change_id) FILTER (change_action = if(is_update, 'INSERT', 'DELETE'))
                OVER (PARTITION BY transaction_id) THEN 'superseded'
            ELSE if(is_update, 'updated', 'deleted')
        END AS outcome
    FROM pos_changes LEFT JOIN known USING (transaction_id)
)
SELECT * EXCLUDE (held),
    CASE WHEN outcome IN ('updated', 'deleted') THEN held ELSE (outcome = 'inserted')::BIGINT END
        AS rows_affected
FROM judged
