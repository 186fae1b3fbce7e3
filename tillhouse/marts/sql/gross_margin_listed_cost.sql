WITH costs AS (SELECT *, listed_cost AS cost, ' ' AS padding FROM {unit_cost_comparison})
SELECT * FROM {margin_of_costs}
