"""Validation of the Bronze tables: one row per rule, with checked and failed row counts.

Each rule is a failure condition. A row passes if the condition evaluates to false or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of, all_not_null
from tillhouse.functions.numbers import null_to_zero, total
from tillhouse.functions.parsing import to_number, to_time_of_day
from tillhouse.functions.periods import day_of
from tillhouse.runtime import repartition_to_cores
from tillhouse.schemas import ORDER_STATUSES, SENSOR_COLUMNS
from tillhouse.silver.readings import with_parsed_payload

Rules = dict[str, Column]


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the failures of all rules in one pass."""
    return check_rules_by_scope(df, (F.lit(True), rules))


def check_rules_by_scope(
    df: DataFrame, *scoped_rules: tuple[Column, Rules]
) -> DataFrame:
    """Like `check_rules`, but apply each rule set only to rows that match its scope condition."""
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(in_scope).alias("rows_checked"),
            F.count_if(in_scope & is_violation).alias("rows_failed"),
        )
        for in_scope, rules in scoped_rules
        for name, is_violation in rules.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def check_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Evaluate the `repeated_id` rule, which fails every row with a duplicated non-null key."""
    key_count = F.col("copies")
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.lit("repeated_id").alias("rule_name"),
            total(key_count).alias("rows_checked"),
            total(F.when(all_not_null(key) & (key_count > 1), key_count)).alias(
                "rows_failed"
            ),
        )
    )


def validate_sales(bronze: DataFrame) -> DataFrame:
    """Check Bronze sales for invalid values that cleaning would clamp, null out or pass through."""
    time = to_time_of_day(F.col("transaction_time"))
    rules = {
        "missing_id": F.isnull("transaction_id"),
        "missing_store": F.isnull("store_id"),
        "missing_category": F.isnull("category"),
        "bad_quantity": _not_positive("quantity"),
        "bad_price": _not_positive("unit_price"),
        "bad_discount": F.isnull("discount_pct") | (F.col("discount_pct") < 0),
        "discount_over_100": F.col("discount_pct") > 100,
        "missing_amount": F.isnull("total_amount"),
        "bad_timestamp": F.isnull("transaction_date") | time.isNull(),
    }
    return check_rules(bronze, rules).union(
        check_duplicate_ids(bronze, "transaction_id")
    )


def validate_events(bronze: DataFrame) -> DataFrame:
    """Check Bronze events and readings for data that the Silver merge would drop or null out."""
    # The outer explode keeps every event, so one pass covers both event and reading rules.
    readings = F.posexplode_outer("document.readings").alias("reading_no", "reading")
    exploded = with_parsed_payload(repartition_to_cores(bronze)).select("*", readings)
    event_rules = {
        "missing_id": F.isnull("event_id"),
        "missing_timestamp": F.isnull("events_ts"),
        "missing_metadata": F.isnull("document.metadata"),
        "no_readings": F.isnull("reading_no"),
    }
    sensor = F.col("reading.sensor")
    value = F.col("reading.value")
    reading_rules = {
        "missing_sensor": sensor.isNull(),
        "unlisted_sensor": ~sensor.isin(*SENSOR_COLUMNS),
        "missing_value": value.isNull(),
        "bad_value": value.isNotNull() & to_number(value).isNull(),
    }
    return check_rules_by_scope(
        exploded,
        (null_to_zero("reading_no") == 0, event_rules),
        (all_not_null("reading_no"), reading_rules),
    ).union(check_duplicate_ids(bronze, "event_id"))


def validate_orders(bronze: DataFrame) -> DataFrame:
    """Check Bronze order versions for inconsistent fields, and for values that would exclude them
    from the margin mart or distort its results."""
    cost_keys = ("store_id", "category")
    delivery_date = F.col("actual_delivery")
    rules = {
        "missing_id": F.isnull("order_id"),
        "missing_cost_key": ~all_not_null(*cost_keys),
        "padded_cost_key": any_of(F.trim(key) != F.col(key) for key in cost_keys),
        "bad_status": F.isnull("order_status")
        | ~F.lower("order_status").isin(*ORDER_STATUSES),
        "zero_divisor": null_to_zero("quantity_received") == 0,
        "bad_cost": _not_positive("unit_cost") | _not_positive("total_cost"),
        "over_received": F.col("quantity_received") > F.col("quantity_ordered"),
        "delivered_before_order": delivery_date < day_of("order_date"),
        "wrong_late_flag": F.col("is_late")
        != (delivery_date > F.col("expected_delivery")),
    }
    return check_rules(bronze, rules)


def _not_positive(column: str) -> Column:
    return null_to_zero(column) <= 0
