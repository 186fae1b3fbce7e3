WITH days AS (
    SELECT upper(trim(store_id)) AS store_id, transaction_date AS day, count(*) AS loaded
    FROM pos_raw
    WHERE store_id IS NOT NULL AND transaction_date <= load_ts::DATE
    GROUP BY 1, 2
), spells AS (
    SELECT store_id, day, lead(day) OVER (PARTITION BY store_id ORDER BY day) AS next_day,
        max(day) OVER () AS last_day, avg(loaded) OVER (PARTITION BY store_id) AS usual
    FROM days
)
SELECT store_id, day + 1 AS first_missing, coalesce(next_day - 1, last_day) AS last_missing,
    (last_missing - day)::INT AS missing_days, missing_days * usual AS expected_rows,
    next_day IS NULL AS is_ongoing
FROM spells
WHERE last_missing > day
