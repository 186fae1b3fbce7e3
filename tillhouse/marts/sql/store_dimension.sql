WITH facts (id, day, a, b, c, d) AS (
    SELECT upper(trim(store_id)), transaction_date, store_name, store_city, store_region, 0
    FROM {pos_silver_merge}
)
SELECT * EXCLUDE (d) RENAME (id AS store_id, a AS store_name, b AS store_city, c AS store_region)
FROM {attribute_history}
