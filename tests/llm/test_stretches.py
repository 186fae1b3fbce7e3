"""Test the memory use and intermediate storage of the duplicate substring search."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_documents_df
from tillhouse.llm import stretches
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.workers import map_batches

TEXTS = 500
TEXT_BYTES = 20_000


@pytest.fixture
def unrelated(spark):
    """Return a single-partition DataFrame of long texts with no duplicate content."""
    # The texts are synthetic random data in which no anchor occurs twice.
    rng = random.Random(1)
    rows = [(doc_id, rng.randbytes(TEXT_BYTES // 2).hex()) for doc_id in range(TEXTS)]
    return create_documents_df(spark, rows).coalesce(1)


def test_long_texts_are_processed_in_size_limited_batches(
    spark, unrelated, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    total_bytes, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 5_000_000))
        return batch

    def instrumented_map_batches(df, function, schema):
        return map_batches(
            df, lambda batches: function(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(stretches, "map_batches", instrumented_map_batches)
    assert (
        remove_repeated_bytes(unrelated).filter("kept = binary(text)").count() == TEXTS
    )
    assert oversized_batches.value == 0
    assert total_bytes.value == pytest.approx(TEXTS * TEXT_BYTES, rel=0.01)
    assert spark.conf.get(config_key) == original_value


def test_spans_without_shared_anchors_are_not_materialized(
    unrelated, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.runtime._shared_root", lambda _: tmp_path.as_uri())
    assert (
        remove_repeated_bytes(unrelated).filter("kept = binary(text)").count() == TEXTS
    )
    assert {
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    } == {0}
