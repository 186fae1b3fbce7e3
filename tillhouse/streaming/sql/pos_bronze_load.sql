SELECT * EXCLUDE (load_ts, record_no, reason) FROM {till_records} WHERE reason IS NULL
