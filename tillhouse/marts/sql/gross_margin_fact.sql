WITH costs AS (SELECT *, per_item_cost AS cost, '' AS padding FROM {unit_cost_comparison})
SELECT * FROM {margin_of_costs}
