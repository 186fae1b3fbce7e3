"""Test reports and quality checks against hand-computed results, including ties, nulls and zeros."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    build_csv_text,
    csv_line,
    day,
    sensor_event,
    event,
    exported_order,
    timestamp_at_minute,
    order,
    sale,
    write_parquet,
    write_text,
)
from tests.comparing import collect_sorted_tuples
from tests.odd_tables import write_tables
from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.marts.gross_margin import GROSS_MARGIN
from tillhouse.plans.catalogue import JOBS
from tillhouse.quality.layers import reconcile_control_totals
from tillhouse.schemas import ORDER_EXPORT

MINUTES_PER_DAY = 1440


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a job on Bronze tables and collects all or selected columns."""

    def run_job(job: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            JOBS[job](spark, str(write_tables(tmp_path, tables))), *columns
        )

    return run_job


def rows_to_dicts(column_names: str, rows: tuple[tuple, ...]) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def build_sales(column_names: str, *rows: tuple) -> list[dict]:
    return [
        sale(f"T{i}", **fields)
        for i, fields in enumerate(rows_to_dicts(column_names, rows))
    ]


def build_orders(column_names: str, *rows: tuple) -> list[dict]:
    return [
        order(row_no=i, **fields)
        for i, fields in enumerate(rows_to_dicts(column_names, rows))
    ]


def test_rfm_assigns_equal_scores_to_ties(result):
    bronze_rows = build_sales(
        "customer_id transaction_date total_amount",
        *[
            ("A", day(0), 0.1),
            ("A", day(9), 0.2),
            ("B", day(9), 0.3),
            ("B", day(9), None),
        ],
        *[("C", day(4), -0.125), (None, day(30), 9.0), ("D", None, 9.0)],
    )
    assert result("customer_rfm", pos_raw=bronze_rows) == [
        ("A", 0, 2, 0.3, 2, 4, 2),
        ("B", 0, 1, 0.3, 2, 1, 2),
        ("C", 5, 1, -0.13, 1, 1, 1),
    ]


def test_growth_ratio_requires_previous_month_revenue(result):
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    bronze_rows = build_sales(
        "transaction_date category total_amount",
        *[
            (date(2024, 12, 31), "tea", 10.0),
            (december, None, 0.0),
            (january, "TEA", 15.0),
        ],
        *[(january, None, 5.0), (march, "Tea", 4.0), (march, None, -4.0)],
    )
    columns = ("month_start", "category", "revenue_share", "growth_ratio")
    assert result("category_analysis", *columns, pos_raw=bronze_rows) == [
        (december, None, 0.0, None),
        (december, "TEA", 1.0, None),
        (january, None, 0.25, None),
        (january, "TEA", 0.75, 1.5),
        (march, None, None, None),
        (march, "TEA", None, None),
    ]


def test_orders_as_of_include_only_completed_batches(result):
    bronze_rows = build_orders(
        "order_id loaded order_status",
        *[("O1", 0, "pending"), ("O1", 3.9, "shipped"), ("O1", 4, "delivered")],
        *[
            ("O2", 4.5, "pending"),
            (None, 0, "delayed"),
            ("O3", 10 * MINUTES_PER_DAY + 5, "pending"),
        ],
    )
    actual = result("erp_orders_as_of", "order_id", "order_status", erp_raw=bronze_rows)
    assert actual == [(None, "delayed"), ("O1", "shipped")]


def test_margin_uses_mean_cost_from_latest_order_date(result):
    sales = build_sales("transaction_date", (day(-1),), (day(0),), (day(5),), (day(6),))
    orders = build_orders(
        "order_id order_date unit_cost",
        *[
            ("O1", timestamp_at_minute(0), 1.0),
            ("O2", timestamp_at_minute(MINUTES_PER_DAY - 1), 3.0),
        ],
        *[
            ("O3", timestamp_at_minute(4 * MINUTES_PER_DAY), 0.0),
            ("O4", timestamp_at_minute(6 * MINUTES_PER_DAY), 4.0),
        ],
    )
    assert result("product_margin_as_of", pos_raw=sales, erp_raw=orders) == [
        ("P1", day(-1), 2, 9.0, None, None, None),
        ("P1", day(0), 2, 9.0, day(0), 2.0, 5.0),
        ("P1", day(5), 2, 9.0, day(0), 2.0, 5.0),
        ("P1", day(6), 2, 9.0, day(6), 4.0, 1.0),
    ]


def test_recurring_order_status_starts_new_period(result):
    versions = [(0, "Pending"), (5, " pending "), (9, None), (9, "pending")]
    assert result(
        "order_status_history", erp_raw=build_orders("loaded order_status", *versions)
    ) == [
        ("O1", 1, "pending", timestamp_at_minute(0), timestamp_at_minute(9), False, 2),
        ("O1", 2, None, timestamp_at_minute(9), timestamp_at_minute(9), False, 1),
        ("O1", 3, "pending", timestamp_at_minute(9), None, True, 1),
    ]


def test_outage_requires_gap_over_three_times_median(result):
    # Gaps of 1, 1, 1, 3, 6 and 7 minutes have a median of 2. The 6-minute gap is exactly at the
    # threshold, so it is not an outage.
    bronze_rows = [
        event(readings={}, events_ts=timestamp_at_minute(minute))
        for minute in (0, 1, 1, 2, 3, 6, 12, 19)
    ]
    outages = result("device_outages", iot_raw=bronze_rows)
    assert outages == [
        ("D1", timestamp_at_minute(12), timestamp_at_minute(19), 420.0, 120.0)
    ]


def test_excursion_continues_while_max_temperature_exceeds_threshold(result):
    readings = [(0, 8), (1, 2), (1, 9), (2, "junk"), (3, 11), (4, 8), (5, 8.1)]
    bronze_rows = [
        event(None, 0, {"temp_c": value}, events_ts=timestamp_at_minute(minute))
        for minute, value in readings
    ]
    assert result("temperature_excursions", iot_raw=bronze_rows) == [
        (
            "D1",
            timestamp_at_minute(1),
            timestamp_at_minute(3),
            timestamp_at_minute(4),
            2,
            11.0,
        ),
        ("D1", timestamp_at_minute(5), timestamp_at_minute(5), None, 1, 8.1),
    ]


def test_discount_regression_requires_discount_variance(result):
    bronze_rows = build_sales(
        "category discount_pct quantity",
        *[("a", None, 1), ("a", 100, 6), ("a", 101, 9), ("a", 50, 0)],
        *[("b", 10, 1), ("b", 10, 2), ("c", 0, 3), ("c", 20, 3)],
    )
    assert result("discount_response", pos_raw=bronze_rows) == [
        ("A", 2, pytest.approx(0.05), pytest.approx(1), pytest.approx(1)),
        ("B", 2, None, None, None),
        ("C", 2, 0.0, 3.0, None),
    ]


def get_failed_rules(report: list[tuple]) -> dict[str, str]:
    return {rule: f"{failed}/{checked}" for rule, checked, failed in report if failed}


def test_pos_quality_rules(result):
    bronze_rows = [
        sale(None, quantity=0, discount_pct=100, store_id=""),
        sale(None, unit_price=None, discount_pct=101, transaction_time="24:00:00"),
        sale("T1", category=None, discount_pct=0),
        sale("T1", total_amount=None, discount_pct=None, transaction_date=None),
    ]
    failed_once = "bad_quantity bad_price discount_over_100 missing_category missing_amount bad_discount"
    failed_twice = dict.fromkeys(["missing_id", "repeated_id", "bad_timestamp"], "2/4")
    report = result("pos_quality_report", pos_raw=bronze_rows)
    assert (
        get_failed_rules(report)
        == dict.fromkeys(failed_once.split(), "1/4") | failed_twice
    )
    assert ("missing_store", 4, 0) in report


def test_sensor_quality_rules(result):
    bronze_rows = [
        event("E1", readings={"temp_c": "4.5", "TEMP_C": None, "footfall": "NaN"}),
        event(
            "E1",
            raw_payload=json.dumps({"metadata": [], "readings": [7]}),
            events_ts=None,
        ),
        event(None, raw_payload=json.dumps(sensor_event())[:-1]),
    ]
    assert get_failed_rules(result("sensor_quality_report", iot_raw=bronze_rows)) == {
        **dict.fromkeys(["missing_id", "missing_timestamp", "no_readings"], "1/3"),
        **dict.fromkeys(["repeated_id", "missing_metadata"], "2/3"),
        **dict.fromkeys(["missing_sensor", "unlisted_sensor", "bad_value"], "1/4"),
        "missing_value": "2/4",
    }


def test_erp_quality_rules(result):
    bronze_rows = [
        order(
            None, order_status="SHIPPED", quantity_received=None, actual_delivery=day(5)
        ),
        order(order_status=" shipped", quantity_received=11, actual_delivery=day(6)),
        order(store_id="S1 ", category=None, total_cost=0.0, actual_delivery=day(-1)),
        order(
            order_date=timestamp_at_minute(600), actual_delivery=day(0), is_late=None
        ),
    ]
    report = result("erp_quality_report", erp_raw=bronze_rows)
    assert len(report) == 9 and {row[1:] for row in report} == {(4, 1)}


def test_future_dated_sale_does_not_create_feed_gap(result):
    bronze_rows = build_sales(
        "store_id transaction_date loaded",
        *[
            ("S1", day(0), MINUTES_PER_DAY),
            ("S1", day(3), 4 * MINUTES_PER_DAY),
            ("S2", day(2), 3 * MINUTES_PER_DAY),
        ],
        ("S3", date(2099, 1, 1), MINUTES_PER_DAY),
    )
    assert result("store_feed_gaps", pos_raw=bronze_rows) == [
        ("S1", day(1), day(2), 2, 2.0, False),
        ("S2", day(3), day(3), 1, 1.0, True),
    ]


def test_product_dimension_allows_null_price_and_subcategory(result):
    bronze_rows = [sale(unit_price=None, subcategory=None)]
    expected = ("P1", 1, "Tea", "FOOD", None, None, day(0), None, True)
    assert result("product_dimension", pos_raw=bronze_rows) == [expected]


@pytest.mark.parametrize("depth", [1_200, 11_000])
def test_payload_profile_handles_deep_nesting_and_surrogate_keys(
    spark, tmp_path, depth
):
    # Synthetic data: a payload with an unpaired surrogate as a key, plus two malformed copies.
    payload = f'{{"\\ud83d": "]", "d": {"[" * depth}true{"]" * depth}}}'
    raw_payloads = [payload, payload[:-1], payload.replace("true", "NaN")]
    write_tables(
        tmp_path, {"iot_raw": [event(raw_payload=text) for text in raw_payloads]}
    )
    profile_df = JOBS["payload_field_profile"](spark, str(tmp_path))
    type_summary_df = profile_df.groupBy("json_type").agg(
        F.sum("occurrences"), F.max("field_path")
    )
    assert collect_sorted_tuples(type_summary_df) == [
        ("array", depth, "$.d" + "[]" * (depth - 1)),
        ("boolean", 1, "$.d" + "[]" * depth),
        ("string", 1, "$.\\ud83d"),
    ]


def test_reconciliation_detects_one_cent_mart_discrepancy(spark, warehouse, tmp_path):
    write_text(tmp_path / "landing/pos/a.csv", build_csv_text(csv_line()))
    write_parquet(
        tmp_path / "landing/parquet/a.parquet", ORDER_EXPORT, [exported_order()]
    )
    totals_df = JOBS["layer_control_totals"](
        spark, str(tmp_path / "landing"), warehouse.path
    )
    assert set(collect_sorted_tuples(totals_df, "balanced")) == {(True,)}

    columns_to_corrupt = {
        DAILY_SALES: "total_revenue_generated",
        GROSS_MARGIN: "total_cost_generated",
    }
    for mart, column in columns_to_corrupt.items():
        mart.table(warehouse).replace(
            mart.read(warehouse).withColumn(column, F.col(column) + 0.01)
        )
    unbalanced_df = reconcile_control_totals(warehouse).filter("NOT balanced")
    assert collect_sorted_tuples(unbalanced_df, "control") == [
        ("daily_sales_revenue",),
        ("gross_margin_cost",),
    ]
