SELECT source_file,
    count(record_no) FILTER (reason IS NULL) AS rows_loaded,
    count(reason) AS rows_quarantined,
    sum(total_amount) FILTER (reason IS NULL) AS amount_loaded,
    min(transaction_date) FILTER (reason IS NULL) AS first_date,
    max(transaction_date) FILTER (reason IS NULL) AS last_date
FROM pos_files LEFT JOIN {till_records} USING (source_file)
GROUP BY source_file
