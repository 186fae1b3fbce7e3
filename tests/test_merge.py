"""Tests for MERGE between two DataFrames."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillhouse.operators.merge import Delete, Update, merge

TARGET_SCHEMA = "key string, a int, b int"
SOURCE_SCHEMA = "key string, a int, b int, action string, position int"


@pytest.fixture
def merged(spark):
    def run_merge(target, source, **options):
        return merge(
            create_df(spark, TARGET_SCHEMA, target),
            create_df(spark, SOURCE_SCHEMA, source),
            ["key"],
            **options
        )

    return run_merge


def test_inserts_all_unmatched_rows_including_duplicate_and_null_keys(merged):
    source = [(key, 2, 2, "", 0) for key in ("known", "new", "new", None)]
    result_df = merged([("known", 1, 1), (None, 1, 1)], source)
    expected = [(None, 1), (None, 2), ("known", 1), ("new", 2), ("new", 2)]
    assert collect_sorted_tuples(result_df, "key", "a") == expected


def test_update_sets_only_listed_columns_even_to_null(merged):
    result_df = merged(
        [("k", 1, 1), ("k", 2, 2)], [("k", None, 9, "", 0)], matched=[Update(["a"])]
    )
    assert collect_sorted_tuples(result_df) == [("k", None, 1), ("k", None, 2)]


def test_first_matching_clause_takes_precedence(merged):
    target = [("k", 1, 1)]
    source = [("k", 9, 9, "delete", 0)]
    delete = Delete(F.col("action") == "delete")
    update = Update(["a"])
    assert collect_sorted_tuples(merged(target, source, matched=[delete, update])) == []
    assert collect_sorted_tuples(merged(target, source, matched=[update, delete])) == [
        ("k", 9, 1)
    ]


def test_multiple_updates_to_same_row_require_latest_by(merged):
    source = [("k", 8, 8, "", 2), ("k", 9, 9, "", 1)]
    clauses = [Update(["a"])]
    with pytest.raises(SparkRuntimeException, match="latest_by"):
        merged([("k", 1, 1)], source, matched=clauses).collect()
    result_df = merged([("k", 1, 1)], source, matched=clauses, latest_by=["position"])
    assert collect_sorted_tuples(result_df) == [("k", 8, 1)]
    assert merged([("other", 1, 1)], source, matched=clauses).count() == 3


@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_row_by_row_reference(spark, merged, seed):
    rng = random.Random(seed)
    keys = [None, "hot", "hot", "hot", *"abcdefghijklmnop"]
    values = [None, 1, 2, 3]

    def generate_row() -> tuple:
        return rng.choice(keys), rng.choice(values), rng.choice(values)

    target = [generate_row() for _ in range(20)]
    source = [
        (*generate_row(), rng.choice(["a", "b", "delete", "add", None]), n)
        for n in range(60)
    ]

    target_keys = {key for key, _, _ in target} - {None}
    expected = [
        change[:3]
        for change in source
        if change[3] == "add" and change[0] not in target_keys
    ]
    latest_changes = {
        change[0]: change for change in source if change[3] in ("a", "b", "delete")
    }
    for key, a, b in target:
        _, new_a, new_b, action, _ = key and latest_changes.get(key) or [None] * 5
        if action != "delete":
            expected.append(
                (key, new_a if action == "a" else a, new_b if action == "b" else b)
            )

    action = F.col("action")
    clauses = [
        *(Update([name], action == name) for name in "ab"),
        Delete(action == "delete"),
    ]
    result_df = merged(
        target,
        source,
        matched=clauses,
        insert_when=action == "add",
        latest_by=["position"],
    )
    assert_same_rows(result_df, create_df(spark, TARGET_SCHEMA, expected))
