"""Tests that compare each built-in job with its SQL definition on every input data set."""

import pytest

from tests.comparing import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
)
from tillhouse.plans.catalogue import JOBS

# Approximate and ML jobs have no exact expected output, so only their keys are checked here.
NON_EXACT_JOB_KEYS = {
    "approx_unique_customers": ["grain", "store_id", "month_start"],
    "approx_cart_quantiles": ["store_region", "category"],
    "approx_frequent_products": ["product_sku"],
    "customer_segments": ["customer_id"],
    "demand_forecast": ["store_id", "category", "forecast_date"],
    "late_delivery_model": ["order_id"],
    "open_order_late_risk": ["order_id"],
    "product_recommendations": ["customer_id", "position"],
    "sensor_fault_model": ["device_id", "events_ts", "event_id"],
}

parametrize_data_sets = pytest.mark.parametrize(
    "data_set", ["sample", "odd", "extreme", "empty"]
)


@pytest.fixture(scope="module")
def job_rows(spark, data_sets, ahead):
    def run(job: str, data_set: str) -> list[dict]:
        return collect_dicts(JOBS[job](spark, str(data_sets[data_set])))

    return ahead("job_rows", run)


def test_only_non_exact_jobs_lack_sql_definitions():
    assert {job for job in JOBS if job not in SQL_DEFINITIONS} == set(
        NON_EXACT_JOB_KEYS
    )


@parametrize_data_sets
@pytest.mark.parametrize("job", [job for job in JOBS if job in SQL_DEFINITIONS])
def test_job_matches_sql_definition(job_rows, data_sets, job, data_set):
    expected = run_sql_definition(job, data_sets[data_set])
    assert (
        expected or data_set != "odd"
    ), "the awkward tables give this job nothing to do"
    assert_same_rows(job_rows(job=job, data_set=data_set), expected)


@parametrize_data_sets
@pytest.mark.parametrize("job", NON_EXACT_JOB_KEYS)
def test_non_exact_job_returns_one_row_per_key(job_rows, job, data_set):
    rows = job_rows(job=job, data_set=data_set)
    assert bool(rows) == (data_set != "empty")
    assert len(
        {tuple(row[name] for name in NON_EXACT_JOB_KEYS[job]) for row in rows}
    ) == len(rows)
