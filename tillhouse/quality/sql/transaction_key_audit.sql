SELECT count(*) AS total_rows, count(transaction_id) AS id_count,
    count(DISTINCT transaction_id) AS distinct_ids, id_count - distinct_ids AS surplus_rows
FROM {pos_silver_merge}
