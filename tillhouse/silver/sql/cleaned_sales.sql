-- Every row of pos_raw, cleaned.
SELECT * REPLACE (
        upper(category) AS category,
        greatest(quantity, 0) AS quantity,
        greatest(unit_price, 0) AS unit_price,
        greatest(discount_pct, 0) AS discount_pct,
        CASE lower(payment_method) WHEN 'credit card' THEN 'CC' WHEN 'debit card' THEN 'DC'
            ELSE payment_method END AS payment_method
    ),
    CASE WHEN regexp_full_match(transaction_time, '([01]\d|2[0-3])(:[0-5]\d){2}')
        THEN transaction_date + try_cast(transaction_time AS TIME) END AS transactions_ts,
    b.quantity * b.unit_price - b.quantity * b.unit_price * b.discount_pct / 100 AS line_total
FROM pos_raw b
