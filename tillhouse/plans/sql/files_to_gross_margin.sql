WITH pos_raw AS (FROM {till_records} WHERE reason IS NULL),
erp_raw AS (FROM {order_records} WHERE reason IS NULL)
SELECT * FROM {gross_margin_fact}
