SELECT store_id, transaction_date, count(*) AS sale_rows,
    coalesce(sum(total_amount), 0) AS charged_revenue,
    coalesce(sum(line_total), 0) AS computed_revenue,
    count(*) - count(gap) AS incomplete_rows,
    count(*) FILTER (round(gap, 4) > 0.01) AS mismatched_rows,
    coalesce(sum(gap) FILTER (round(gap, 4) > 0.01), 0) AS mismatched_amount
FROM (SELECT *, abs(total_amount - line_total) AS gap FROM {pos_silver_merge})
GROUP BY ALL
