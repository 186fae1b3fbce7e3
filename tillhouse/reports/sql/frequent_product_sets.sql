WITH RECURSIVE entries AS MATERIALIZED {basket_entries},
holders(product_skus, basket) AS (
    SELECT DISTINCT []::VARCHAR[], basket FROM entries
    UNION ALL
    SELECT list_append(product_skus, product_sku) AS larger, basket
    FROM holders JOIN entries USING (basket)
    WHERE len(product_skus) = 0 OR product_sku > product_skus[-1]
    QUALIFY count(*) OVER (PARTITION BY larger)
        >= (SELECT greatest(5, max(basket) / 2000) FROM entries)
)
SELECT product_skus, len(product_skus)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM entries) AS support
FROM holders
WHERE len(product_skus) > 0
GROUP BY product_skus
