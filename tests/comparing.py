"""Helpers for order-insensitive row comparison, with a tolerance for floating-point sums."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sql_definitions import SqlDefinitions

SQL_DEFINITIONS = SqlDefinitions()

# JSON string columns, compared by parsed content rather than formatting.
JSON_COLUMNS = {"raw_col", "raw_payload"}


def run_sql(sql: str, data_dir: Path | str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def run_sql_definition(name: str, data_dir: Path | str) -> list[dict]:
    """Run the named SQL definition against the tables in `data_dir`."""
    return run_sql(SQL_DEFINITIONS.query(name), data_dir)


def collect_dicts(result: DataFrame | list[dict]) -> list[dict]:
    """Collect rows as dictionaries. Uses Arrow, which unlike `collect` fails on a truncated transfer."""
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(map(_normalise_row, collect_dicts(result)), key=_sort_key)
        for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}, expected {expected_row}"


def _normalise_row(row: dict) -> dict:
    return {
        name: (
            json.dumps(json.loads(value, parse_int=float), sort_keys=True)
            if name in JSON_COLUMNS and _is_json(value)
            else value
        )
        for name, value in sorted(row.items())
    }


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    rounded_floats = [
        f"{value + 0.0:.5e}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return repr(exact_values), repr(rounded_floats)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
