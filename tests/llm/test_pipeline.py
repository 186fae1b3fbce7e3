"""Test each corpus pipeline stage, and check the reports against their SQL definitions."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import definitions, jobs
from tillhouse.runtime import materialize

ARTICLES = [(n, generate_text(100 + n, 150 + 5 * n)) for n in range(100, 130)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!!! ")) for n in range(200, 210)
]


def write_tables(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, 1) for n, _ in ARTICLES[:25]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:7]
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, ids_of, tmp_path):
    shared_passage = " ".join(ARTICLES[3][1].split()[20:80])
    unique_text = generate_text(7, 200)
    near_duplicate = (300, ARTICLES[0][1].replace("ka", "Ka", 3))
    partial_duplicate = (301, f"{shared_passage} {unique_text}")
    excerpt = (302, shared_passage)
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *ARTICLES,
            ARTICLES[1],
            *LOW_QUALITY_DOCS,
            near_duplicate,
            partial_duplicate,
            excerpt,
        ],
    )

    docs, ids_by_stage = jobs.read_table(spark, data_dir, "documents"), []
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.schema == schema
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    article_ids = [n for n, _ in ARTICLES]
    assert ids_by_stage == [
        sorted([*article_ids, 101, 300, 301, 302]),
        [*article_ids, 301, 302],
        [*article_ids, 301],
    ]
    expected_docs = [*ARTICLES, (301, unique_text)]
    actual = docs.select("doc_id", "text", "n_chars").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, text, len(text)) for n, text in expected_docs
    )

    token_counts = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(token_counts) == {
        n: len(ids_of(jobs.BYTE_BPE, text)) + 1 for n, text in expected_docs
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, rows):
    data_dir = write_tables(spark, tmp_path, rows)
    docs = jobs.read_table(spark, data_dir, "documents")
    filtered, simhash_deduped, passage_deduped, packed_segments = (
        stage(spark, docs, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert to_sorted_tuples(filtered) == to_sorted_tuples(docs.collect())
    assert len({row.text for row in simhash_deduped}) == len(simhash_deduped)
    passthrough_rows = [row for row in filtered if row.doc_id is None or not row.text]
    assert all(row in passage_deduped for row in passthrough_rows)
    assert sum(segment.start == 0 for segment in packed_segments) == len(rows)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.repeated_passages, "documents", definitions.REPEATED_PASSAGES_SQL),
        (jobs.nearest_vectors, "embeddings", definitions.NEAREST_VECTORS_SQL),
    ],
    ids=["repeated_passages", "nearest_vectors"],
)
def test_report_matches_sql_definition(spark, sample_dir, job, table, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual_df = job(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
            expected.fetchall()
        )
