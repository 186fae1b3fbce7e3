SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM pos_raw
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_ts DESC, source_file DESC, store_id DESC, store_name DESC, store_city DESC,
        store_region DESC, cashier_id DESC, customer_id DESC, transaction_date DESC,
        transaction_time DESC, product_sku DESC, product_name DESC, category DESC, subcategory DESC,
        quantity DESC, unit_price DESC, discount_pct DESC, total_amount DESC, payment_method DESC,
        loyalty_points DESC
) = 1
