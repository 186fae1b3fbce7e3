WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, category,
        sum(cents) AS cents, sum(quantity)::BIGINT AS units, avg(discount_pct) AS average_discount
    FROM {sales_in_cents}
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, m.category, m.cents::DOUBLE AS revenue, m.units, m.average_discount,
    m.cents / nullif(sum(m.cents) OVER (PARTITION BY m.month_start), 0)::DOUBLE AS revenue_share,
    m.cents / nullif(earlier.cents, 0)::DOUBLE AS growth_ratio
FROM months m LEFT JOIN months earlier
    ON m.category IS NOT DISTINCT FROM earlier.category
    AND m.month_start = earlier.month_start + INTERVAL 1 MONTH
