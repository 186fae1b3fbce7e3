"""Tests that the customer mart counts days exactly, using few aggregation groups per customer."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import day, create_df, sale
from tests.comparing import collect_sorted_tuples
from tillhouse.reports.customers import customer_summary
from tillhouse.schemas import POS


def most_groups(plan) -> int:
    """Return the largest output row count of any aggregate in an executed plan, across tasks."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return most_groups(plan.executedPlan())
    if name.endswith("QueryStage"):
        return most_groups(plan.plan())
    output_rows = (
        plan.longMetric("numOutputRows").value() if name.endswith("Aggregate") else 0
    )
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return max([output_rows, *map(most_groups, children)])


def test_groups_per_customer_stay_bounded_when_sales_span_partitions(spark):
    num_customers, num_days = 200, 128
    row_id = F.col("id")
    columns = {
        "customer_id": (row_id % num_customers).cast("string"),
        "transaction_date": F.date_add(
            F.lit(day(0)), (row_id / num_customers).cast("int")
        ),
    }
    ids_df = spark.range(num_customers * num_days, numPartitions=16)
    summary_df = customer_summary(ids_df.withColumns(columns).to(POS.bronze))
    assert [row.shopping_days for row in summary_df.collect()] == [
        num_days
    ] * num_customers
    assert (
        num_customers
        <= most_groups(summary_df._jdf.queryExecution().executedPlan())
        <= 5 * num_customers
    )


def test_shopping_days_are_exact_before_and_after_unix_epoch(spark):
    dates = [
        date(1900, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        *map(day, range(130)),
    ]
    sales = [sale(transaction_date=sale_date) for sale_date in [*dates, *dates, None]]
    null_date_sale = sale(customer_id="C2", transaction_date=None)
    summary_df = customer_summary(
        create_df(spark, POS.bronze, [*sales, null_date_sale])
    )
    assert collect_sorted_tuples(
        summary_df, "customer_id", "shopping_days", "first_date", "last_date"
    ) == [
        ("C1", len(dates), dates[0], dates[-1]),
        ("C2", 0, None, None),
    ]
