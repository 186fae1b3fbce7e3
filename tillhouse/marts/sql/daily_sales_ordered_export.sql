SELECT row_number() OVER (
        ORDER BY report_date, store_id, category, store_name, store_city, store_region
    ) AS position, *
FROM {daily_sales_fact}
