"""Byte-level BPE that uses a trie to encode each shared word prefix once per batch.

Removing the last token from a BPE encoding leaves the encoding of the remaining prefix. An encoding
is therefore fully determined by the last token of each prefix, which can be computed from the last
tokens of shorter prefixes. Distinct words are inserted into a trie, a depth-first traversal computes
the last tokens along its edges, and each word's encoding is recovered by backtracking.

Only pre-tokenization is delegated to the tokenizers library, whose Unicode tables define it.
"""

import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.frames import with_struct_fields
from tillhouse.llm.tokenizing import (
    CHAR_TO_BYTE,
    BatchEncoder,
    TokenizerFile,
    valid_utf8_text,
    get_offsets_and_bytes,
    supports_per_word_encoding,
)
from tillhouse.llm.workers import apply_arrow_udf

_NO_TOKEN = -1


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add an `ids` column matching the tokenizers library's output without added special tokens.

    Special tokens that appear in the text are mapped to their ids. Null and empty texts produce no
    ids, and nothing is truncated. Rows are encoded independently, so duplicates are preserved.
    """
    _get_model(tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _get_model(tokenizer).encode(texts)

    return docs.withColumn(
        "ids", apply_arrow_udf(encode_texts, "array<int>", valid_utf8_text())
    )


def decode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    _get_model(tokenizer)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _get_model(tokenizer).decode(id_lists)

    return df.withColumn("decoded", apply_arrow_udf(decode_ids, "string", F.col("ids")))


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and decode in a single UDF to avoid serializing the ids back to Python."""
    _get_model(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_model(tokenizer).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_model(tokenizer).decode(ids)], ["ids", "decoded"]
        )

    result_schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs, apply_arrow_udf(encode_and_decode, result_schema, valid_utf8_text())
    )


class _TrieNode:
    """A node in a compressed trie (radix tree), where non-branching paths form a single edge."""

    __slots__ = ("children", "edge", "word")

    def __init__(self, edge: str):
        self.edge = edge
        self.children: dict[str, _TrieNode] = {}
        self.word: str | None = None

    def insert(self, word: str) -> None:
        node, depth = self, 0
        while depth < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = _TrieNode(word[depth:])
            elif not word.startswith(child.edge, depth):
                split_node = _TrieNode(os.path.commonprefix([child.edge, word[depth:]]))
                child.edge = child.edge[len(split_node.edge) :]
                split_node.children[child.edge[0]] = child
                child = node.children[word[depth]] = split_node
            node, depth = child, depth + len(child.edge)
        node.word = word


class TrieBpe:
    """A byte-level BPE model. Tokens are identified internally by their rank in merge order."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        vocabulary = definition["model"]["vocab"]
        ranks = dict(zip(CHAR_TO_BYTE, range(256), strict=True))
        self._letters = dict(ranks)
        self._right_half = [_NO_TOKEN] * 256
        self._merges_by_right: dict[int, dict[int, int]] = {}
        for merge in definition["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    "each merge must form a new token from two earlier ones"
                )
            self._merges_by_right.setdefault(ranks[right], {})[ranks[left]] = len(ranks)
            self._right_half.append(ranks[right])
            ranks[left + right] = len(ranks)
        self._lengths = [len(token) for token in ranks]
        self._packed = [struct.pack("<I", vocabulary[token]) for token in ranks]

        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._added = {
            content: struct.pack("<I", token_id)
            for content, token_id in added_tokens.items()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self._batches = BatchEncoder(
            self._encode_strings, supports_per_word_encoding(definition)
        )

        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in (vocabulary | added_tokens).items()
        }
        # The last entry is an empty placeholder for all unknown ids.
        decode_table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [np.empty(0, np.uint32), *self._batches.each(texts)]
        offsets = np.cumsum([len(ids) for ids in id_arrays])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(id_arrays).view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(self._decoded(id_lists), pa.string(), size=len(id_lists))

    def _decoded(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        unknown_id = len(self._spellings) - 1
        for row_ids in np.split(ids, np.cumsum(id_lists.value_lengths().fill_null(0)))[
            :-1
        ]:
            indices = np.where(
                (row_ids >= 0) & (row_ids < unknown_id), row_ids, unknown_id
            )
            yield get_offsets_and_bytes(self._spellings.take(indices))[
                1
            ].tobytes().decode(errors="replace")

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        pretokenized = [list(self._parts(string)) for string in strings]
        encodings = self._encode_words(
            {part for parts in pretokenized for part in parts if isinstance(part, str)}
        )
        return [
            b"".join([encodings.get(part, part) for part in parts])
            for parts in pretokenized
        ]

    def _parts(self, string: str) -> Iterator[str | bytes]:
        """Pre-tokenize a string, yielding byte-level words and the packed ids of added tokens."""
        for index, segment in enumerate(self._around_added.split(string)):
            if index % 2:
                yield self._added[segment]
            else:
                yield from (
                    word for word, _ in self._splitter.pre_tokenize_str(segment)
                )

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        root = _TrieNode("")
        for word in words:
            root.insert(word)
        encodings = {}
        last_tokens = []
        stack = [(root, 0)]
        while stack:
            node, depth = stack.pop()
            del last_tokens[depth:]
            self._extend(last_tokens, node.edge)
            if node.word is not None:
                encodings[node.word] = self._read_off(last_tokens)
            for child in node.children.values():
                stack.append((child, len(last_tokens)))
        return encodings

    def _extend(self, last_tokens: list[int], chars: str) -> None:
        """Extend the prefix one character at a time, appending each new prefix's last token.

        The token starts as the new character and is repeatedly merged leftward. The candidate left
        neighbours are the preceding prefix's last token and, recursively, its right halves. The
        token merges with the earliest-formed candidate for which that merge ranks before the one
        that would otherwise consume the candidate.
        """
        lengths = self._lengths
        right_half = self._right_half
        merges_by_right = self._merges_by_right
        sentinel_rank = len(lengths)
        for depth, char in enumerate(chars, len(last_tokens)):
            token, next_token = _NO_TOKEN, self._letters[char]
            while next_token != token:
                token = next_token
                if lengths[token] <= depth and (merges := merges_by_right.get(token)):
                    left = last_tokens[depth - lengths[token]]
                    parent_rank = sentinel_rank
                    while left != _NO_TOKEN:
                        if (
                            merge_rank := merges.get(left, sentinel_rank)
                        ) < parent_rank:
                            next_token = merge_rank
                        left, parent_rank = right_half[left], left
            last_tokens.append(token)

    def _read_off(self, last_tokens: list[int]) -> bytes:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._packed[token])
            end -= self._lengths[token]
        return b"".join(reversed(ids))


@functools.lru_cache(maxsize=1)
def _get_model(tokenizer: TokenizerFile) -> TrieBpe:
    """Return the model, cached per process. Also run on the driver to reject unsupported files early."""
    return TrieBpe(tokenizer.definition())


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_model_options))
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
