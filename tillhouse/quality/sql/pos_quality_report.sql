UNPIVOT (
    SELECT count(*) AS rows_checked,
        count(*) - count(transaction_id) AS missing_id,
        count(*) FILTER (copies > 1) AS repeated_id,
        count(*) - count(store_id) AS missing_store,
        count(*) - count(category) AS missing_category,
        count(*) - count(*) FILTER (quantity > 0) AS bad_quantity,
        count(*) - count(*) FILTER (unit_price > 0) AS bad_price,
        count(*) - count(*) FILTER (discount_pct >= 0) AS bad_discount,
        count(*) FILTER (discount_pct > 100) AS discount_over_100,
        count(*) - count(total_amount) AS missing_amount,
        count(*) - count(transaction_date)
            FILTER (regexp_full_match(transaction_time, '([01]\d|2[0-3])(:[0-5]\d){2}'))
            AS bad_timestamp
    FROM (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS copies FROM pos_raw)
) ON * EXCLUDE (rows_checked) INTO NAME rule_name VALUE rows_failed
