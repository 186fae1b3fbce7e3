WITH RECURSIVE linked AS MATERIALIZED (
    SELECT sku_a, sku_b FROM {shared_baskets}
    WHERE baskets_both >= 2 AND 20 * baskets_both >= baskets_a + baskets_b - baskets_both
), reach(product_sku, relative_sku) AS (
    SELECT product_sku, product_sku FROM {basket_entries}
    UNION
    SELECT product_sku, sku_b FROM reach JOIN linked ON relative_sku = sku_a
)
SELECT product_sku, min(relative_sku) AS family_sku, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE sku_a = product_sku) AS links
FROM reach
GROUP BY product_sku
