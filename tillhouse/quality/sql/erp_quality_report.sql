UNPIVOT (
    SELECT count(*) AS rows_checked,
        count(*) - count(order_id) AS missing_id,
        count(*) - count(store_id || category) AS missing_cost_key,
        count(*) FILTER (regexp_matches(store_id, '^ | $') OR regexp_matches(category, '^ | $'))
            AS padded_cost_key,
        count(*) - count(*)
            FILTER (lower(order_status) IN ('pending', 'shipped', 'delayed', 'delivered'))
            AS bad_status,
        count(*) - count(nullif(quantity_received, 0)) AS zero_divisor,
        count(*) - count(*) FILTER (unit_cost > 0 AND total_cost > 0) AS bad_cost,
        count(*) FILTER (quantity_received > quantity_ordered) AS over_received,
        count(*) FILTER (actual_delivery < order_date::DATE) AS delivered_before_order,
        count(*) FILTER (is_late <> (actual_delivery > expected_delivery)) AS wrong_late_flag
    FROM erp_raw
) ON * EXCLUDE (rows_checked) INTO NAME rule_name VALUE rows_failed
