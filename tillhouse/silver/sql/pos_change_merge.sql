WITH target AS {pos_silver_merge},
changes AS (WITH pos_raw AS (FROM pos_changes) FROM {cleaned_sales}),
deciding AS (
    SELECT * FROM changes
    WHERE change_action = if(is_update, 'INSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
)
SELECT * FROM target ANTI JOIN deciding USING (transaction_id)
UNION ALL BY NAME
SELECT d.* EXCLUDE (change_id, change_action, is_update)
FROM deciding d JOIN target t ON d.transaction_id = t.transaction_id
WHERE d.is_update
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_action, is_update)
FROM changes ANTI JOIN target USING (transaction_id)
WHERE change_action = 'INSERT' AND NOT is_update
