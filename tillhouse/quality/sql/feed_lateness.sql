WITH loaded AS (
    SELECT 'pos' AS feed, load_ts::DATE AS load_date, transaction_date AS day FROM pos_raw
    UNION ALL SELECT 'iot', loaded_at::DATE, events_ts::DATE FROM iot_raw
), delays AS (
    SELECT *, (load_date - day)::INT AS delay FROM loaded
)
SELECT feed, load_date, count(*) AS loaded_rows, count(*) - count(day) AS undated_rows,
    count(*) FILTER (delay > 1) AS late_rows, count(DISTINCT day) AS dates_touched,
    max(delay) AS max_delay_days,
    list(delay ORDER BY delay)[(count(day) * 99 + 99) // 100] AS p99_delay_days
FROM delays
GROUP BY feed, load_date
