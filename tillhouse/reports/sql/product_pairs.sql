SELECT * EXCLUDE (all_baskets),
    baskets_both / baskets_a AS confidence_ab,
    baskets_both / baskets_b AS confidence_ba,
    baskets_both * all_baskets / (baskets_a * baskets_b) AS lift
FROM {shared_baskets}
WHERE sku_a < sku_b AND baskets_both >= 3
