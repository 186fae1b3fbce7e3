"""Built-in reports. Each runs one operator over Parquet tables and summarizes its output.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding). Text and token IDs are replaced with checksums so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import WORD_PATTERN, stored, text_bytes
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.phrase_dedup import remove_repeated_passages
from tillhouse.llm.quality import fit_quality_model, extract_text_features
from tillhouse.llm.sharding import assign_shards, with_slots
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.llm.tokenizing import TokenizerFile
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.llm.trie_bpe import round_trip
from tillhouse.runtime import scratch_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

QUALITY_THRESHOLD = 0.7

# Storage overhead per row, excluding the text.
_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated substrings of 400+ bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed when 50-word passages are kept only in their first document."""
    deduped_text = F.array_join(
        F.regexp_extract_all("kept", F.lit(WORD_PATTERN), 0), " "
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report checksums of each document's byte-level BPE token IDs and decoded text."""
    tokenizer = TokenizerFile.open(spark, BYTE_BPE, tokenizer_dir)
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th embedding, quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, by default in scratch space, and read them back."""
    store_dir = store_dir or f"{scratch_path(spark)}/tokens"
    tokenizer = TokenizerFile.open(spark, WORD_BPE, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer, end_id=2
    )
    return _with_checksum(read_token_store(spark, store_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    features = stored(
        docs.select("doc_id", extract_text_features().alias("statistics"))
    )
    model = fit_quality_model(features, training_labels(spark, data_dir))
    scores = features.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def sequence_packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position after packing into 1,024-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the `sequence_packing_report` output for any DataFrame of documents."""
    tokenizer = TokenizerFile.open(docs.sparkSession, BYTE_BPE, tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer, end_id=0, capacity=1024)
    return pack_chunks(_with_checksum(chunks), capacity=1024).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards, partitioned by language, source and size."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        *("doc_id", "lang", "source"),
        (F.length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    dimensions = ["lang", "source", "size"]
    tiebreakers = ["doc_id", "text_crc32"]
    sharded_df = assign_shards(
        stored(doc_metadata), F.col("size"), dimensions, tiebreakers, shards=40
    )
    return with_slots(sharded_df, tiebreakers).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
