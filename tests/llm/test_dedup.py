"""Test byte, passage and SimHash deduplication against brute-force reference implementations."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.phrase_dedup import remove_repeated_passages
from tillhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from tillhouse.llm.suffix_dedup import (
    bounded_common_prefixes,
    remove_repeated_bytes,
    suffix_array,
)


def small_alphabet_rows(symbols: list[str], separator: str) -> list[tuple[int, str]]:
    """Generate random texts from a small alphabet to produce many varied duplicate substrings."""
    rng = random.Random(3)
    return [
        (n, separator.join(rng.choices(symbols, k=rng.randint(0, 70))))
        for n in range(60)
    ]


def long_text_rows() -> list[tuple[int, str]]:
    text = generate_text(9, 40_000)
    return [
        (1, text),
        (2, f"{generate_text(10, 99)} {text[20_000:]}"),
        (0, text[-3000:-1000]),
    ]


def assert_bytes_match(spark, rows, width, **options):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = remove_repeated_bytes(docs, width, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.expected_byte_dedup(rows, width)
    )
    assert keeps_clashing_columns(result)


def assert_passages_match(spark, rows, width, **options):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = remove_repeated_passages(docs, width, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.removed)),
            row.kept.encode().split(),
        )
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.repeated_passages(rows, width)
    )
    assert all(row.kept == (row.text or "") for row in result if not row.removed)
    assert keeps_clashing_columns(result)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 12))
def test_bounded_common_prefixes_match_brute_force(symbols, limit):
    text = np.array(symbols)
    suffix_order = suffix_array(text, limit)
    prefixes = [
        (symbols * (limit + 1))[offset : offset + limit] for offset in suffix_order
    ]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert prefixes == sorted(prefixes)
    assert bounded_common_prefixes(text[suffix_order - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + long_text_rows(), []], ids=["odd", "empty"]
)
def test_removes_repeated_bytes(spark, rows):
    assert_bytes_match(spark, rows, 400)


def test_byte_dedup_handles_oversized_anchor_groups(spark):
    assert_bytes_match(spark, small_alphabet_rows(["a", "é"], ""), 17, max_group=2)


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + long_text_rows(), []], ids=["odd", "empty"]
)
def test_removes_repeated_passages(spark, rows):
    assert_passages_match(spark, rows, 50)


def test_passage_dedup_handles_oversized_anchor_groups(spark):
    assert_passages_match(
        spark, small_alphabet_rows(["yes", "no\n"], " "), 11, max_group=2
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_groups_near_duplicates_and_keeps_one_per_group(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = brute_force.expected_simhash_groups(rows, 2)
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in group_near_duplicates(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.collect()
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in expected
        if doc_id == group_id
    }
    assert sorted(
        (row.doc_id, brute_force.simhash(row.text)) for row in result
    ) == sorted(representatives)
    assert keeps_clashing_columns(result)


def test_simhash_does_not_truncate_long_text():
    text = f"{'same old words ' * 23_000}{'and other ones ' * 24_000}"
    assert simhash(text.encode(), 3) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(("distance", "segments"), [(2, 32), (1, 16), (3, 8)])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(1)
    values = {0, 2**64 - 1, 2**63, rng.getrandbits(64)}
    while len(values) < 400:
        values.add(
            rng.choice(sorted(values))
            ^ 1 << rng.choice([0, 1, 2, 3, 30, 31, 61, 62, 63])
        )
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    pairs = combinations(signed_values, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_pairs(
                    fingerprints_df, distance, segments
                ).collect(),
            )
        )
        == expected
    )
