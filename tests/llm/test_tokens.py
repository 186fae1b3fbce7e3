"""Tests that encoding, storage and packing match the tokenizers library's full-text output."""

import json
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs, tokenizing, trie_bpe
from tillhouse.llm.jobs import BYTE_BPE, WORD_BPE
from tillhouse.llm.packing import (
    find_best_fill,
    chunk_documents,
    pack_chunks,
    generate_packing_patterns,
    build_sequences,
)
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizerFile,
    supports_per_word_encoding,
    library_encoder,
)

# Fragments that tokenizers treat specially, concatenated in arbitrary order.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff",
    *"aaeS.,'é\u0301ßΣİ7²漢🙂<|\x00",
    *["'s", "'ll", "the", "  ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    max_size=6,
)
ROWS = [
    *edge_case_rows(),
    (20, generate_text(9, 20_000)),
    (21, "x" * 30_000),
    (22, "a<|endoftext|> b"),
]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.fixture(scope="module")
def trie_model(tokenizer_files) -> trie_bpe.TrieBpe:
    return trie_bpe.TrieBpe(tokenizer_files[BYTE_BPE].definition())


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_files, ids_of, name, texts
):
    actual = library_encoder(tokenizer_files[name]).each(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [ids_of(name, text) for text in texts]


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(
    spark, tokenizer_files, tmp_path
):
    definition = tokenizer_files[BYTE_BPE].definition()
    assert all(
        supports_per_word_encoding(file.definition())
        for file in tokenizer_files.values()
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    file = TokenizerFile.open(spark, "prefixed.json", str(tmp_path))
    (actual,) = library_encoder(file).each(pa.array(["one,\ntwo."]))
    assert (
        actual.tolist()
        == Tokenizer.from_str(json.dumps(definition)).encode("one,\ntwo.").ids
    )
    with pytest.raises(ValueError, match="byte-level"):
        trie_bpe.encode(create_documents_df(spark, []), file)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=EDGE_CASE_TEXTS | st.lists(st.text("aeinrst -=", max_size=60), max_size=20)
)
def test_trie_encoding_matches_merge_based_bpe(trie_model, ids_of, texts):
    ids = trie_model.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [ids_of(BYTE_BPE, text) for text in texts]
    assert trie_model.decode(ids).tolist() == texts


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_documents_are_encoded_and_decoded(spark, tokenizer_files, ids_of, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    file = tokenizer_files[BYTE_BPE]
    expected = to_sorted_tuples(
        (doc_id, ids_of(BYTE_BPE, text), text or "") for doc_id, text in rows
    )
    two_step_df = trie_bpe.decode(trie_bpe.encode(docs_df, file), file)
    for decoded_df in (trie_bpe.round_trip(docs_df, file), two_step_df):
        result = decoded_df.collect()
        assert (
            to_sorted_tuples((row.doc_id, row.ids, row.decoded) for row in result)
            == expected
        )
        assert keeps_clashing_columns(result)


def test_decoding_invalid_ids_matches_library(spark, tokenizer_files, library):
    truncated_ids = library[BYTE_BPE].encode("a🙂").ids[:-1]
    rows = [(truncated_ids,), (None,), ([64, None, -5, 99_999, 50_256],)]
    df = spark.createDataFrame(rows, "ids array<int>")
    actual = [
        row.decoded for row in trie_bpe.decode(df, tokenizer_files[BYTE_BPE]).collect()
    ]
    assert actual == [library[BYTE_BPE].decode(truncated_ids), "", "a<|endoftext|>"]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], []], ids=["odd", "two", "empty"])
def test_token_store_round_trips_in_doc_id_order(
    spark, tokenizer_files, ids_of, tmp_path, rows
):
    path = str(tmp_path / "a store")
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_store(docs_df, path, tokenizer_files[WORD_BPE], end_id=2)
    actual = read_token_store(spark, path).orderBy("start").collect()

    expected = [(doc_id, [*ids_of(WORD_BPE, text), 2]) for doc_id, text in rows]
    assert to_sorted_tuples(
        (row.doc_id, unpack_ids(row.ids)) for row in actual
    ) == to_sorted_tuples(expected)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    sizes = [len(unpack_ids(row.ids)) for row in actual]
    assert [row[1:3] for row in actual] == list(
        zip(accumulate(sizes, initial=0), sizes)
    )


def test_each_document_is_one_dictionary_compressed_frame(
    spark, ids_of, sample_dir, tmp_path
):
    store = tmp_path / "store"
    report = (
        jobs.stored_token_ids(spark, sample_dir, str(store))
        .filter("doc_id = 7")
        .first()
    )
    text = (
        jobs.read_table(spark, sample_dir, "documents")
        .filter("doc_id = 7")
        .first()
        .text
    )
    expected = np.array([*ids_of(WORD_BPE, text), 2], "<u2")
    assert report.ids_crc32 == zlib.crc32(expected.astype(TOKEN_ID_DTYPE))

    entry = spark.read.parquet(str(store / "index")).filter("doc_id = 7").first()
    frame = (store / "frames" / entry.file).read_bytes()[entry.offset :][: entry.size]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    assert (
        zstandard.ZstdDecompressor(dictionary).decompress(frame) == expected.tobytes()
    )
    assert len(frame) < len(zstandard.compress(expected.tobytes()))

    with pytest.raises(FileExistsError):
        jobs.stored_token_ids(spark, sample_dir, str(store))
    # Replace the dictionary with a synthetic one that does not match any store.
    (store / "dictionary.zstd").write_bytes(b"another dictionary")
    (store / ".dictionary.zstd.crc").unlink()
    with pytest.raises(ValueError, match="does not match"):
        read_token_store(spark, str(store))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_minimizes_unused_capacity(available, capacity):
    choices = product(
        *(range(0, size * count + 1, size) for size, count in available.items())
    )
    chosen = find_best_fill(available, capacity)
    assert chosen <= Counter(available)
    assert sum(chosen.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_packing_plan_stays_small_for_billions_of_chunks():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    plan = list(generate_packing_patterns(histogram, 1024))
    used = Counter()
    for pattern, repeats in plan:
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == histogram and len(plan) < 5000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        total_tokens
        <= 1024 * sum(repeats for _, repeats in plan)
        < 1.001 * total_tokens
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_each_token_is_packed_exactly_once(spark, tokenizer_files, ids_of, rows):
    chunks_df = chunk_documents(
        create_documents_df(spark, rows), tokenizer_files[BYTE_BPE], 0, capacity=200
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), capacity=200)
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {
        row[0]: unpack_ids(row.ids)
        for row in build_sequences(packed_df, 7, capacity=200).collect()
    }

    encoded_docs = [(doc_id, [*ids_of(BYTE_BPE, text), 0]) for doc_id, text in rows]
    expected = [
        (i, start, len(t), t[start : start + 200])
        for i, t in encoded_docs
        for start in range(0, len(t), 200)
    ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, unpack_ids(row.ids))
        for row in packed_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert keeps_clashing_columns(packed_rows)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence_rows in groupby(packed_rows, lambda row: row.sequence_id):
        ids = []
        for row in sequence_rows:
            assert row.offset == len(ids)
            ids += unpack_ids(row.ids)
        padding = 0 if len(ids).bit_count() == 1 else 200 - len(ids)
        assert len(ids) <= 200 and sequences[sequence_id] == ids + [7] * padding


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id int, start int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, capacity=8)


def test_sample_corpus_packs_with_under_one_percent_padding(spark, sample_dir):
    chunks = jobs.sequence_packing_report(spark, sample_dir).collect()
    assert sum(row.length for row in chunks) > 0.99 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_round_trip_report_hashes_ids_and_text(spark, ids_of, sample_dir):
    def build_expected_row(doc_id, text):
        ids = ids_of(BYTE_BPE, text)
        hashes = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *hashes

    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.bpe_round_trip(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        build_expected_row(*doc) for doc in docs
    )


def test_word_cache_eviction_does_not_change_ids(tokenizer_files, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 1000)
    monkeypatch.setattr(tokenizing, "_NEW_WORDS_AT_ONCE", 7)
    texts = [generate_text(seed, 10 * seed) for seed in range(30)]
    actual = library_encoder(tokenizer_files[BYTE_BPE]).each(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        ids_of(BYTE_BPE, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_low_code_points_encode_correctly_within_words(tokenizer_files, ids_of, name):
    texts = [f"{letter}An d{letter} {letter}" for letter in map(chr, range(0x300))]
    actual = library_encoder(tokenizer_files[name]).each(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [ids_of(name, text) for text in texts]
