SELECT store_id, category, count(*) AS order_rows, count(*) FILTER (costed) AS costed_rows,
    avg(total_cost / quantity_received) FILTER (costed) AS per_item_cost,
    sum(total_cost) FILTER (costed) / nullif(sum(quantity_received) FILTER (costed), 0)
        AS weighted_cost,
    avg(unit_cost) AS listed_cost
FROM (SELECT *, total_cost IS NOT NULL AND quantity_received <> 0 AS costed FROM {erp_silver_merge})
GROUP BY ALL
