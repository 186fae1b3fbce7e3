WITH moments AS (
    SELECT category, count(*) AS sale_rows, avg(x) AS mean_x, avg(y) AS mean_y,
        (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
        (count(*) * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy
    FROM (SELECT category, discount_pct::BIGINT AS x, quantity::BIGINT AS y FROM {pos_silver_merge})
    WHERE category IS NOT NULL AND y > 0 AND x <= 100
    GROUP BY category
)
SELECT category, sale_rows, xy / nullif(xx, 0) AS slope, mean_y - slope * mean_x AS intercept,
    slope * xy / nullif(yy, 0) AS r_squared
FROM moments
