-- Every data line of the till files, typed, with the reason why it is rejected, if any.
WITH lines AS (
    SELECT source_file, landed_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS record_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS parts FROM pos_files)
), unquoted AS (
    SELECT *, [
        CASE WHEN regexp_full_match(trim(f), '"([^"]|"")*"')
            THEN trim(replace(trim(f)[2:-2], '""', '"')) ELSE trim(f) END
        FOR f IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
    ] AS texts
    FROM lines
    WHERE record_no > 1 AND trim(line) <> ''
), fields AS (
    SELECT *, [CASE WHEN t NOT IN ('NULL', 'null', '', 'N/A') THEN t END FOR t IN texts] AS f
    FROM unquoted
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS INT) END FOR t IN f] AS ints,
        [
            CASE WHEN regexp_full_match(t, '[-+.eE\d]+') AND isfinite(try_cast(t AS DOUBLE))
                THEN try_cast(t AS DOUBLE) END
            FOR t IN f
        ] AS doubles,
        CASE WHEN regexp_full_match(f[8], '\d{4}-\d\d-\d\d') AND f[8] >= '0001'
            THEN try_cast(f[8] AS DATE) END AS day,
        CASE WHEN regexp_full_match(f[9], '([01]\d|2[0-3])(:[0-5]\d){2}') THEN f[9] END AS clock
    FROM fields
)
SELECT f[1] AS transaction_id, f[2] AS store_id, f[3] AS store_name, f[4] AS store_city,
    f[5] AS store_region, f[6] AS cashier_id, f[7] AS customer_id, day AS transaction_date,
    clock AS transaction_time, f[10] AS product_sku, f[11] AS product_name, f[12] AS category,
    f[13] AS subcategory, ints[14] AS quantity, doubles[15] AS unit_price, ints[16] AS discount_pct,
    doubles[17] AS total_amount, f[18] AS payment_method, ints[19] AS loyalty_points,
    landed_at AS load_ts, source_file, record_no,
    CASE
        WHEN len(f) <> 19 THEN 'field_count'
        WHEN list_count([f[8], f[9], f[14], f[15], f[16], f[17], f[19]])
            > list_count([day::VARCHAR, clock])
            + list_count([ints[14], doubles[15], ints[16], doubles[17], ints[19]]) THEN 'bad_value'
    END AS reason
FROM typed
