WITH sales AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM {pos_silver_merge}
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, coalesce(sum(total_amount), 0) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
