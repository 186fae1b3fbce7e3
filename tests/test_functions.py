"""Value-level tests for the column expressions. The malformed inputs are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, timestamp_at_minute
from tests.comparing import collect_sorted_tuples
from tillhouse.functions import documents, numbers, parsing, periods

# This time falls in the DST gap of the test session's time zone, which must not affect results.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

PARSER_CASES = {
    parsing.to_integer: (
        {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1},
        ["2147483648", "7.0", "1e3", " 7", "7\n", "٧"],
    ),
    parsing.to_number: (
        {"2.5": 2.5, "-.5": -0.5, "3.": 3.0, "1e2": 100.0},
        ["NaN", "Infinity", "1e999", "1.5f", "0x10", "1,5"],
    ),
    parsing.to_date: (
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2025-3-3", "2025-03", "2025-03-03 10:00:00", "0000-01-01"],
    ),
    parsing.to_time_of_day: (
        {"23:59:59": "23:59:59"},
        ["24:00:00", "9:00:00", "10:60:00"],
    ),
    parsing.to_timestamp: (
        {"2025-03-09 02:30:00": DST_GAP_TIMESTAMP},
        ["2025-03-09", "2025-03-09T02:30:00", "2025-03-09 02:30:00.5"],
    ),
    parsing.to_wall_clock: (
        {
            "2025-03-09 02:30:00": DST_GAP_TIMESTAMP,
            "2025-03-09T02:30:00.000Z": DST_GAP_TIMESTAMP,
            "2025-03-09T02:30:00.25-08:00": DST_GAP_TIMESTAMP.replace(
                microsecond=250_000
            ),
        },
        ["2025-03-09", "2025-03-09T02:30", "2025-03-09T02:30:00 or so"],
    ),
}


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_sorted_tuples(df.withColumn("result", function(F.col("value"))))
    )


@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parser_accepts_only_expected_format(spark, parse):
    valid_cases, invalid_inputs = PARSER_CASES[parse]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    assert evaluate_column_function(spark, parse, expected) == expected


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        88.4: 88,
        2147483647.4: 2**31 - 1,
        3e9: None,
        math.inf: None,
    }
    assert (
        evaluate_column_function(spark, numbers.round_to_integer, expected, "double")
        == expected
    )


def test_money_is_summed_in_exact_cents(spark):
    amounts = [0.1, 0.2, 0.125, -0.375, None, math.nan, math.inf]
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    assert collect_sorted_tuples(df.agg(numbers.sum_money("amount"))) == [
        (Decimal("0.05"),)
    ]


def test_batches_begin_on_even_minutes(spark):
    expected = {
        timestamp_at_minute(0): timestamp_at_minute(0),
        timestamp_at_minute(1.999): timestamp_at_minute(0),
        timestamp_at_minute(2): timestamp_at_minute(2),
    }
    expected[DST_GAP_TIMESTAMP.replace(minute=31)] = DST_GAP_TIMESTAMP
    df = create_df(
        spark, "loaded timestamp_ntz", [(timestamp,) for timestamp in expected]
    )
    batched_df = df.withColumn("batch", periods.batch_number("loaded"))
    assert (
        dict(
            collect_sorted_tuples(
                batched_df.withColumn("batch", periods.batch_start("batch"))
            )
        )
        == expected
    )


def test_parse_document_requires_one_complete_json_value(spark):
    def extract_field(text):
        return documents.parse_document(text, "a: string")["a"]

    expected = {'{"a": 1}': "1", ' {"a": "x", "b": []} ': "x", '{"a": [1]}': "[1]"}
    invalid = ['{"a": 1', '{"a": 1} x', '{"a": 1}, 2', '{"a": 1}]', "{'a': 1}", ""]
    expected |= dict.fromkeys([*invalid, '{"A": 1}', '[{"a": 1}]'])
    assert evaluate_column_function(spark, extract_field, expected) == expected


def test_type_mismatch_nulls_only_the_affected_value(spark):
    def extract_values(text):
        schema = "a: struct<v: string>, b: array<struct<v: string>>"
        return documents.parse_document(text, schema)["b"]["v"]

    expected = {
        '{"b": [{"v": 1}, null]}': ["1", None],
        '{"b": [7, {"v": 1}, []]}': [None, "1", None],
        '{"a": "odd", "b": [{"v": 1}]}': ["1"],
        '{"b": {"v": 1}}': None,
    }
    assert evaluate_column_function(spark, extract_values, expected) == expected


def test_parse_documents_accepts_top_level_array_or_single_value(spark):
    def count_documents(text):
        return F.array_size(documents.parse_documents(text))

    expected = {
        "[]": 0,
        '\n[{"a": 1},\n 2, [3, 4]]': 3,
        '{"a": 1}': 1,
        "7": 1,
        "null": 1,
    }
    expected |= dict.fromkeys(
        ["", " ", '[{"a": 1}, {', "[1] [2]", "[1], [2]", "1, 2", "[NaN]"]
    )
    assert evaluate_column_function(spark, count_documents, expected) == expected


def test_parsed_values_are_independent_of_sibling_elements(spark):
    def extract_values(text):
        parsed = documents.parse_document(
            text, "a: struct<v: string>, b: array<struct<v: string>>"
        )
        return F.array_prepend(parsed["b"]["v"], parsed["a"]["v"])

    prefix = '{"a": {"v": 2.0}, "b": [{"v": 1.50}, {"v": 1e3}, '
    siblings = ["null", "7", '"{\\"v\\": 1}"', "[]"]
    expected = {
        f"{prefix}{sibling}]}}": ["2.0", "1.5", "1000.0", None] for sibling in siblings
    }
    assert evaluate_column_function(spark, extract_values, expected) == expected


def test_sum_money_includes_large_amounts_and_raises_on_overflow(spark):
    def collect_sum(amount: float) -> list[tuple]:
        return collect_sorted_tuples(
            create_df(spark, "x double", [(amount,)]).agg(numbers.sum_money("x"))
        )

    assert collect_sum(1e30) == [(Decimal(10**30),)]
    with pytest.raises(Exception, match="too large to be money"):
        collect_sum(1e40)
