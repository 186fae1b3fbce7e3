WITH customers AS (
    SELECT customer_id,
        (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
        count(DISTINCT transaction_date) AS frequency, sum(cents) AS cents, count(*) OVER () AS n
    FROM {sales_in_cents}
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, cents::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // n)::INT AS m_score
FROM customers
