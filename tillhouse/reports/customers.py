"""Customer reports. Walk-in sales have no customer ID and are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import sum_money, single_bit_mask, total
from tillhouse.functions.periods import month_of
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sequences import compute_rank_counts
from tillhouse.runtime import materialize

SCORE_LEVELS = 5


def customer_summary(sales: DataFrame) -> DataFrame:
    """Summarize each customer's spend, activity, loyalty points and most purchased category."""
    # Grouping sets aggregate each customer by category, 64-day bucket and store in one pass. Only
    # category rows carry the sums; bucket rows count shopping days using a bitmap.
    dimensions = ["category", "day_span", "store_id"]
    epoch_day = F.unix_date("transaction_date")
    metrics = {
        "sale_rows": F.count("*"),
        "spend": F.sum("total_amount"),
        "units": F.sum("quantity"),
        "loyalty_points": F.sum("loyalty_points"),
    }
    is_category = F.grouping("category") == 0
    is_day_bucket = F.grouping("day_span") == 0
    by_dimension = (
        sales.filter(all_not_null("customer_id"))
        # With customers spread across partitions, partial aggregation would hold nearly three
        # groups per sale. Rebalancing co-locates a customer's sales and still splits skewed keys.
        .hint("rebalance", "customer_id")
        .withColumn("day_span", F.shiftright(epoch_day, 6))
        .groupingSets(
            [["customer_id", dim] for dim in dimensions], "customer_id", *dimensions
        )
        .agg(
            *(
                F.when(is_category, value).alias(name)
                for name, value in metrics.items()
            ),
            F.when(
                is_day_bucket, F.bit_count(F.bit_or(single_bit_mask(epoch_day)))
            ).alias("days"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    category_sort_key = F.when(
        all_not_null("category"), F.struct(-F.col("sale_rows"), "category")
    )
    return by_dimension.groupBy("customer_id").agg(
        *(total(name).alias(name) for name in metrics),
        total("days").alias("shopping_days"),
        F.count("store_id").alias("stores"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(category_sort_key)["category"].alias("favourite_category"),
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) from 1 to 5, based on the fraction of
    customers that rank strictly lower. Ties get equal scores."""
    customers = materialize(
        sales.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_date"),
            F.count_distinct("transaction_date").alias("frequency"),
            sum_money("total_amount").alias("revenue"),
        )
    )
    customer_count, latest_date = customers.agg(
        F.count("*"), F.max("last_date")
    ).first()
    customers = customers.withColumn(
        "recency_days", F.datediff(F.lit(latest_date), "last_date")
    )

    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("revenue"),
    }
    scored = customers.withColumns(
        {name: metric.cast("decimal(38,2)") for name, metric in metrics.items()}
    )
    count_below = customer_count - F.col("at_least")
    scores = compute_rank_counts(
        scored.unpivot([], list(metrics), "scale", "merit"), "merit", keys=["scale"]
    ).withColumn(
        "score",
        (1 + F.floor(SCORE_LEVELS * count_below / max(customer_count, 1))).cast("int"),
    )
    for name in metrics:
        lookup = scores.filter(F.col("scale") == name).select(
            F.col("merit").alias(name), "score"
        )
        scored = (
            join_per_key(scored, lookup, [name])
            .drop(name)
            .withColumnRenamed("score", name)
        )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("revenue").cast("double"),
        *metrics,
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        sales.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id", month_of("transaction_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
