"""Test that Order MinHash matches its definition, is sensitive to edits and runs in the JVM."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.order_minhash import (
    CHARACTER,
    signature_to_hex,
    signature_similarity,
    with_order_minhash,
)


def hash_upper_bits(*values: bytes) -> int:
    """Return the upper 32 bits of Spark's `xxhash64` over the given values."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state >> 32


def selected_tuples(
    text: str | None, num_hashes: int, tuple_size: int
) -> list[list[int]]:
    words = (text or "").encode().split()
    kmers = [hash_upper_bits(*words[i : i + 2]) for i in range(max(1, len(words) - 1))]
    occurrences, ranks = Counter(), []
    for kmer in kmers:
        ranks.append(
            hash_upper_bits(
                kmer.to_bytes(8, "little"), occurrences[kmer].to_bytes(4, "little")
            )
        )
        occurrences[kmer] += 1
    tuples = []
    for origin in range(0, 2**32, 2**32 // num_hashes):
        ranked_positions = sorted(
            range(len(kmers)), key=lambda i: (ranks[i] - origin) % 2**32
        )
        tuples.append(
            [kmers[i] for i in sorted((ranked_positions * tuple_size)[:tuple_size])]
        )
    return tuples


def similarity_to_first(spark, texts: list[str], **options) -> list[float]:
    signatures_df = with_order_minhash(
        create_documents_df(spark, enumerate(texts)), hashes=512, **options
    )
    first_signature = F.lit(signatures_df.filter("doc_id = 0").first().signature)
    return [
        row[0]
        for row in signatures_df.select(
            signature_similarity(F.col("signature"), first_signature)
        ).collect()
    ]


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), (9, generate_text(9, 30_000))], []],
    ids=["odd", "empty"],
)
def test_signatures_hash_lowest_ranked_kmers_in_text_order(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    signatures_df = with_order_minhash(docs, tuple_size=3, hashes=8)
    result = signatures_df.withColumn(
        "hex", signature_to_hex(F.col("signature"))
    ).collect()
    tuples = [(selected_tuples(text, 8, 3),) for _, text in rows]
    tuple_hashes = F.transform("tuples", lambda kmers: F.hash(kmers))
    expected = (
        spark.createDataFrame(tuples, "tuples array<array<long>>")
        .select(tuple_hashes)
        .collect()
    )
    assert [row.signature for row in result] == [row[0] for row in expected]
    assert all(
        row.hex == "".join(f"{n % 2**32:08x}" for n in row.signature) for row in result
    )
    assert keeps_clashing_columns(result)


def test_similarity_decreases_with_edits_and_reordering(spark):
    words = generate_text(1, 3000).split()
    other_words = generate_text(2, 3000).split()
    edits = [
        words[:prefix_length] + other_words[prefix_length:]
        for prefix_length in (3000, 2700, 1500, 0)
    ]
    rotated_words = words[1500:] + words[:1500]
    identical, light_edit, heavy_edit, unrelated, reordered = similarity_to_first(
        spark, [" ".join(variant) for variant in (*edits, rotated_words)]
    )
    assert identical == 1 > light_edit > heavy_edit > unrelated and unrelated < 0.02
    assert 0.35 < reordered < 0.65


def test_character_kmers_handle_text_without_spaces(spark):
    text = generate_text(1, 400).replace(" ", "").replace("\n", "")
    assert (
        similarity_to_first(spark, [text, f"{text}!"], kmer=8, token=CHARACTER)[1] > 0.9
    )


def test_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(spark, sample_dir):
    signatures_df = with_order_minhash(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
