-- The periods of each id in `facts` (id, day, a, b, c, d), every attribute by its daily majority.
WITH votes AS (
    SELECT *,
        count(a) OVER (PARTITION BY id, day, a) AS for_a,
        count(b) OVER (PARTITION BY id, day, b) AS for_b,
        count(c) OVER (PARTITION BY id, day, c) AS for_c,
        count(d) OVER (PARTITION BY id, day, d) AS for_d
    FROM facts
    WHERE id IS NOT NULL
), days AS (
    SELECT id, day, first(a ORDER BY for_a DESC, a) AS a, first(b ORDER BY for_b DESC, b) AS b,
        first(c ORDER BY for_c DESC, c) AS c, first(d ORDER BY for_d DESC, d) AS d
    FROM votes
    GROUP BY id, day
), filled AS (
    SELECT id, day, coalesce(
        last_value(COLUMNS('^[a-d]$') IGNORE NULLS) OVER (PARTITION BY id ORDER BY day),
        first_value(COLUMNS('^[a-d]$') IGNORE NULLS) OVER (
            PARTITION BY id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        )
    )
    FROM days
), starts AS (
    SELECT *, lag((a, b, c, d)) OVER (PARTITION BY id ORDER BY day) AS earlier
    FROM filled
    QUALIFY earlier IS NULL OR (day IS NOT NULL AND earlier IS DISTINCT FROM (a, b, c, d))
)
SELECT id, (row_number() OVER calendar)::INT AS version_no, a, b, c, d, day AS valid_from,
    lead(day) OVER calendar AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW calendar AS (PARTITION BY id ORDER BY day)
