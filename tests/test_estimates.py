"""Tests that compare the approximate jobs with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY
from tests.comparing import (
    run_sql_definition,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tillhouse.marts.customer_sketches import (
    customer_sketches,
    estimate_unique_customers,
)
from tillhouse.plans import live, marts, reports
from tillhouse.reports.sales import cart_quantiles
from tillhouse.schemas import POS
from tillhouse.streaming.frequent_products import MAX_COUNTERS, counters_table

parametrize_data_sets = pytest.mark.parametrize("data_set", ["sample", "odd"])


def assert_frequent_item_estimates(estimates: list[dict], counts: Counter) -> None:
    total = counts.total()
    estimates_by_sku = {row["product_sku"]: row["estimated_rows"] for row in estimates}
    assert {row["total_rows"] for row in estimates} == {total}
    assert {sku for sku, count in counts.items() if count >= 0.005 * total} <= set(
        estimates_by_sku
    )
    for sku, estimate in estimates_by_sku.items():
        assert counts[sku] >= 0.003 * total
        assert abs(estimate - counts[sku]) <= 0.001 * total


@parametrize_data_sets
def test_customer_estimates_at_every_grain(spark, data_sets, data_set):
    exact = defaultdict(list)
    for sale in run_sql_definition("pos_silver_merge", data_sets[data_set]):
        store = sale["store_id"]
        day = sale["transaction_date"]
        customer = sale["customer_id"]
        if None not in (store, day, customer):
            month = day.replace(day=1)
            exact["store_month", store, month].append(customer)
            exact["store", store, None].append(customer)
            exact["month", None, month].append(customer)
            exact["chain", None, None].append(customer)

    estimates = collect_sorted_tuples(
        marts.approx_unique_customers(spark, str(data_sets[data_set]))
    )
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(exact[key]) for key in exact
    }
    for *group, _, customer_count in estimates:
        assert customer_count == pytest.approx(
            len(set(exact[tuple(group)])), rel=0.05, abs=2
        )


def test_sketches_stay_small_and_count_distinct_customers(spark):
    sales_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("customer_id"),
        F.lit("S1").alias("store_id"),
        F.date_add(F.lit(DAY), (F.col("id") % 7).cast("int")).alias("transaction_date"),
    )
    sketches_df = customer_sketches(sales_df)
    assert sketches_df.agg(F.max(F.length("customers"))).first()[0] < 17_000
    for (customer_count,) in collect_sorted_tuples(
        estimate_unique_customers(sketches_df), "customers"
    ):
        assert customer_count == pytest.approx(200_000, rel=0.05)


@parametrize_data_sets
def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_sets, data_set
):
    amounts = defaultdict(list)
    for sale in run_sql_definition("pos_silver_merge", data_sets[data_set]):
        if sale["total_amount"] is not None:
            amounts[sale["store_region"], sale["category"]].append(sale["total_amount"])

    estimates = collect_sorted_tuples(
        reports.approx_cart_quantiles(spark, str(data_sets[data_set]))
    )
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(amounts[key]) for key in amounts
    }
    for region, category, count, *quantiles in estimates:
        group = amounts[region, category]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in group
            assert (
                sum(amount < quantile for amount in group)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(amount <= quantile for amount in group)
                >= (probability - 0.005) * count - 1
            )


def test_large_group_quantiles_exclude_non_finite_values(spark):
    shuffled = (F.col("id") * 7919 % 300_000).cast("double")
    amount = F.explode(F.array(shuffled, F.lit(float("nan")), F.lit(float("inf"))))
    group_columns = {"store_region": F.lit("North"), "category": F.lit("FOOD")}
    sales_df = (
        spark.range(300_000)
        .withColumns(group_columns)
        .withColumn("total_amount", amount)
    )
    [(count, *quantiles)] = collect_sorted_tuples(
        cart_quantiles(sales_df), "amounts", "p50", "p90", "p99"
    )
    assert count == 300_000
    assert quantiles == pytest.approx([150_000, 270_000, 297_000], abs=0.005 * count)


@parametrize_data_sets
def test_frequent_products_over_full_table(spark, data_sets, data_set):
    sales = run_sql("FROM pos_raw WHERE product_sku IS NOT NULL", data_sets[data_set])
    estimates_df = live.approx_frequent_products(spark, str(data_sets[data_set]))
    assert_frequent_item_estimates(
        collect_dicts(estimates_df), Counter(sale["product_sku"] for sale in sales)
    )


def test_frequent_products_when_cardinality_exceeds_max_counters(spark, warehouse):
    row_id = F.col("id")
    bronze = warehouse.bronze(POS.name)
    for batch in range(3):
        sku = (
            F.when(row_id % 190 == 0, "steady")
            .when(row_id % 50 == 1, f"fad {batch}")
            .when(row_id % 400 == 2, "slow")
            .otherwise(F.floor(row_id / 3).cast("string"))
        )
        sales_df = spark.range(batch * 20_000, (batch + 1) * 20_000)
        bronze.append(sales_df.withColumn("product_sku", sku).to(POS.bronze))
        estimates_df = live.approx_frequent_products(spark, warehouse.path)
        assert counters_table(warehouse).read().count() <= MAX_COUNTERS
    counts = Counter(
        sku for (sku,) in collect_sorted_tuples(bronze.read(), "product_sku")
    )
    assert len(counts) > 5 * MAX_COUNTERS
    assert_frequent_item_estimates(collect_dicts(estimates_df), counts)
