SELECT * FROM {daily_sales_fact}
