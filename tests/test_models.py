"""Tests for model accuracy on holdout data, data leakage and degenerate inputs."""

import random

import pandas as pd
import pytest

from tests import scoring
from tests.builders import day, create_df, timestamp_at_minute, order, sale
from tests.comparing import run_sql_definition, collect_dicts, collect_sorted_tuples
from tillhouse.models import sensor_faults
from tillhouse.models.batteries import forecast_battery_life
from tillhouse.models.demand import demand_forecast
from tillhouse.models.late_deliveries import backtest, score_open_orders
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import customer_segments
from tillhouse.plans import models
from tillhouse.schemas import BRONZE_ERP, READINGS, SALES


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    """Return the path to a realistic dataset large enough to measure model accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sales(data_dir) -> pd.DataFrame:
    return pd.DataFrame(run_sql_definition("pos_silver_merge", data_dir))


def reading(hour: int, **fields) -> dict:
    return {
        "event_id": f"E{hour}",
        "device_id": "D1",
        "events_ts": timestamp_at_minute(60 * hour),
    } | fields


def test_segments_are_compact_and_converged(spark, data_dir):
    customers_pdf = pd.DataFrame(
        collect_dicts(models.customer_segments(spark, data_dir))
    )
    nearest_centroid_rate, unexplained_variance = scoring.segment_quality(customers_pdf)
    assert set(customers_pdf.segment) == {0, 1, 2, 3}
    assert nearest_centroid_rate >= 0.97
    assert unexplained_variance <= 0.55


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_each_distinct_customer_profile_gets_its_own_segment(spark, kinds):
    quantities = [1] * 50 + list(range(2, kinds + 1))
    rows = [sale(customer_id=f"C{i}", quantity=n) for i, n in enumerate(quantities)]
    assignments = set(
        collect_sorted_tuples(
            customer_segments(create_df(spark, SALES, rows)), "avg_quantity", "segment"
        )
    )
    assert sorted(segment for _, segment in assignments) == list(range(kinds))


def test_forecast_beats_seasonal_naive_and_is_comparable_to_mean_baseline(
    spark, data_dir, sales
):
    forecast_pdf = pd.DataFrame(collect_dicts(models.demand_forecast(spark, data_dir)))
    errors = scoring.forecast_errors(forecast_pdf, sales)
    assert errors["model"] < errors["last_week"]
    assert errors["model"] <= 1.05 * errors["mean"]


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    def run_forecast(test_day_units: int) -> list[tuple]:
        units = [1000 if offset % 7 == 0 else 100 for offset in range(56)] + [
            test_day_units
        ] * 14
        rows = [
            sale(transaction_date=day(offset), quantity=n)
            for offset, n in enumerate(units)
        ]
        rows += [sale(transaction_date=day(60), store_id="new"), sale(category=None)]
        forecast_df = demand_forecast(create_df(spark, SALES, rows))
        return collect_sorted_tuples(forecast_df, "forecast_date", "predicted_units")

    predictions = run_forecast(test_day_units=0)
    assert predictions == run_forecast(test_day_units=5000)
    assert [date for date, _ in predictions] == [
        day(offset) for offset in range(56, 70)
    ]
    assert [units for _, units in predictions] == pytest.approx(
        [1000, *[100] * 6] * 2, rel=0.1
    )


def test_late_orders_score_higher_than_on_time_orders(spark, data_dir):
    orders_pdf = pd.DataFrame(
        collect_dicts(models.late_delivery_model(spark, data_dir))
    )
    assert len(orders_pdf) >= 300
    assert orders_pdf.late_probability.between(0, 1).all()
    assert (
        scoring.area_under_curve(orders_pdf.late_probability, orders_pdf.is_late)
        >= 0.68
    )


def test_late_delivery_model_trains_only_on_earlier_orders(spark):
    def build_orders(supplier, count: int, day_offset: int, **fields) -> list[dict]:
        fields |= {
            "supplier_id": supplier,
            "order_date": timestamp_at_minute(day_offset * 1440),
        }
        return [order(f"{supplier} {day_offset} {i}", **fields) for i in range(count)]

    late, on_time = (
        {"actual_delivery": day(99), "is_late": flag} for flag in (True, False)
    )
    train_orders = build_orders("slow", 30, 0, **late) + build_orders(
        "quick", 30, 0, **on_time
    )
    flipped_test_orders = build_orders("slow", 200, 28, **on_time) + build_orders(
        "quick", 200, 28, **late
    )
    backtest_df = backtest(
        create_df(spark, BRONZE_ERP, train_orders + flipped_test_orders)
    )
    assert all(
        (row["late_probability"] > 0.5) != row["is_late"]
        for row in collect_dicts(backtest_df)
    )
    assert backtest_df.count() == len(flipped_test_orders)

    open_orders = [
        row
        for name in ("slow", "quick", "unseen", None)
        for row in build_orders(name, 1, 40)
    ]
    scored_df = score_open_orders(
        create_df(spark, BRONZE_ERP, train_orders + open_orders)
    )
    risk = dict(collect_sorted_tuples(scored_df, "supplier_id", "late_probability"))
    assert risk["quick"] < risk["unseen"] == risk[None] < risk["slow"]


def test_recommendations_beat_best_seller_baseline(spark, data_dir, sales):
    train_purchases, test_purchases = scoring.split_purchases(sales, test_days=14)
    result_df = models.product_recommendations(spark, data_dir)
    recs = set(collect_sorted_tuples(result_df, "customer_id", "product_sku"))
    assert len(train_purchases) >= 500
    assert len(recs & test_purchases) > len(
        scoring.recommend_best_sellers(train_purchases, 10) & test_purchases
    )


@pytest.mark.parametrize("data_set", ["sample", "odd"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, data_sets, data_set
):
    sales_pdf = pd.DataFrame(
        run_sql_definition("pos_silver_merge", data_sets[data_set])
    )
    train_purchases, _ = scoring.split_purchases(sales_pdf, test_days=14)
    catalogue = set().union(*train_purchases.values())
    recs = collect_sorted_tuples(
        models.product_recommendations(spark, str(data_sets[data_set]))
    )
    assert [rec[:2] for rec in recs] == [
        (customer, position + 1)
        for customer in sorted(train_purchases)
        for position in range(min(10, len(catalogue - train_purchases[customer])))
    ]
    assert len({(customer, product) for customer, _, product in recs}) == len(recs)
    assert all(
        product in catalogue - train_purchases[customer]
        for customer, _, product in recs
    )


def test_category_affinity_outweighs_only_small_popularity_gaps(spark):
    buyers = {
        "FOOD": {"tea": "AB", "coffee": "AB", "cocoa": "BC"},
        "TOYS": {"ball": "BCD", "doll": "BCDEF"},
    }
    rows = [
        sale(customer_id=customer, product_sku=sku, category=category)
        for category in buyers
        for sku, customers in buyers[category].items()
        for customer in customers
    ]
    recs = collect_sorted_tuples(
        recommend(create_df(spark, SALES, rows)).where("customer_id < 'C'")
    )
    assert recs == [("A", 1, "doll"), ("A", 2, "cocoa"), ("A", 3, "ball")]


def test_detects_point_contextual_and_multivariate_faults_in_later_events(spark):
    """Simulate a chiller that is warmer by day and on Sundays, and draws more power when warm."""
    rng = random.Random(1)

    def generate_events(hours: range, fault_offsets: dict[int, tuple[float, float]]):
        rows = []
        for hour in hours:
            temp_noise = 0.0 if hour in fault_offsets else rng.gauss(0, 1)
            base_temp = 4 + 20 * (9 <= hour % 24 < 18) + 20 * (hour // 24 % 7 == 6)
            temp_offset, power_offset = fault_offsets.get(hour, (0, 0))
            power = 50 + temp_noise + rng.gauss(0, 0.1) + power_offset
            rows.append(
                reading(
                    hour,
                    sensor="temp_c",
                    sensor_value=base_temp + temp_noise + temp_offset,
                )
            )
            rows.append(reading(hour, sensor="power_kw", sensor_value=power))
            # Add an uncorrelated sensor whose name sorts between the two correlated ones.
            rows.append(reading(hour, sensor="pressure", sensor_value=rng.gauss(0, 1)))
        rows.append(
            reading(hours[0], device_id="rare", sensor="temp_c", sensor_value=1e6)
        )
        return sensor_faults.extract_event_values(create_df(spark, READINGS, rows))

    hours_per_week = 7 * 24
    model = sensor_faults.fit_fault_model(
        generate_events(range(-20 * hours_per_week, 0), {-5: (9000, 0)})
    )
    faults = {"spike": (0, 30), "day heat by night": (20, 0), "odd couple": (2.5, -2.5)}
    holdout_df = generate_events(
        range(2 * hours_per_week), dict(enumerate(faults.values(), start=1))
    )
    scored_df = sensor_faults.score_events(holdout_df, model)

    flagged = collect_sorted_tuples(
        scored_df.where("is_fault"), "event_id", "suspect_sensor"
    )
    assert flagged == [("E1", "power_kw"), ("E2", "temp_c"), ("E3", "temp_c")]
    rare_device_df = scored_df.where("device_id = 'rare'")
    assert collect_sorted_tuples(rare_device_df, "fault_score", "is_fault") == [
        (None, None)
    ]


def test_battery_forecast_uses_only_readings_since_last_replacement(spark):
    levels = {
        "D1": [30, 20, 10, 100, None, 96, 94, 255],
        "steady": [50, 50, 50],
        "new": [80],
    }
    rows = [
        reading(24 * offset, device_id=device, battery_pct=level)
        for device in levels
        for offset, level in enumerate(levels[device])
    ]
    assert collect_sorted_tuples(
        forecast_battery_life(create_df(spark, READINGS, rows))
    ) == [
        ("D1", day(3), day(6), 94, pytest.approx(2), pytest.approx(47)),
        ("new", day(0), day(0), 80, None, None),
        ("steady", day(0), day(2), 50, 0, None),
    ]
