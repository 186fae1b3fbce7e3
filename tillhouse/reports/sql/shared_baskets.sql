-- Every two products that share a basket, both ways round.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_sku) AS baskets, max(basket) OVER () AS all_baskets
    FROM {basket_entries}
)
SELECT a.product_sku AS sku_a, b.product_sku AS sku_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b, a.all_baskets
FROM entries a JOIN entries b ON a.basket = b.basket AND a.product_sku <> b.product_sku
GROUP BY ALL
