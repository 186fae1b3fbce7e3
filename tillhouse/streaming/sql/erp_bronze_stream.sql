SELECT * EXCLUDE (load_time, row_no, reason) FROM {order_records} WHERE reason IS NULL
