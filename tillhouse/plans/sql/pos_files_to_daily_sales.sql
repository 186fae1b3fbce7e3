WITH pos_raw AS (FROM {till_records} WHERE reason IS NULL)
SELECT * FROM {daily_sales_fact}
