SELECT * FROM {cleaned_sales}
