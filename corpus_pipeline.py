"""Build packed training sequences: quality filtering, two deduplication passes, and packing.

Each stage consumes the output of the previous one. All but the last preserve their input schema,
so a stage can be run, inspected or rerun independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import jobs
from tillhouse.llm.frames import stored
from tillhouse.llm.phrase_dedup import drop_repeated_passages
from tillhouse.llm.quality import drop_low_quality_documents
from tillhouse.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table.

    Null and empty texts are scored like any other. If no document is labelled low quality, all
    documents are kept.
    """
    return drop_low_quality_documents(
        docs, jobs.training_labels(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group.

    Exact duplicate rows are kept only once. All texts with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the lowest id.

    `n_chars` is recomputed for modified texts, and documents that lose all their words are dropped.
    All other rows, including those with a null id or text, are unchanged.
    """
    return drop_repeated_passages(docs, min_words=50, derived={"n_chars": F.length})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences. A null or empty text yields only its EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
