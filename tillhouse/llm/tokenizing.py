"""Batch tokenization with a word cache, so each distinct word is encoded once.

Token ids are *packed* into one binary value of little-endian uint32s per text. Spark transfers it
with no per-id overhead, and `numpy.frombuffer(ids, TOKEN_ID_DTYPE)` gives a zero-copy view of it.
"""

import functools
import json
import os
import re
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.workers import slices_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker size limit for the word-to-ids cache: about 750,000 words.
_CACHE_BYTES = 32 << 20

# Encoding uses about 15 times the text size in memory, and far more for each uncached word.
_SLICE_BYTES = 1 << 21
_NEW_WORDS_AT_ONCE = 4096

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_BYTE_TO_CHAR = {byte: char for char, byte in CHAR_TO_BYTE.items()}

# Latin-1 letters with an optional leading space. No known pre-tokenizer splits such a word, and NFC
# normalization leaves it unchanged.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# The split pattern of lowercasing BPE tokenizers with end-of-word suffixes, as in tokenizer.json.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that do not depend on context across word boundaries.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizer.json` file, broadcast so that executors do not need access to its path.

    Its size (a few MB) scales with the vocabulary, not the corpus.
    """

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenizerFile":
        """Load and broadcast a file from `folder`, which defaults to the TOKENIZER_DIR env var."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            content = file.read()
        return cls(
            sha256(content).hexdigest(), spark.sparkContext.broadcast(content.decode())
        )

    def definition(self) -> dict:
        return json.loads(self.content.value)

    def greatest_id(self) -> int:
        return max(Tokenizer.from_str(self.content.value).get_vocab().values())


class BatchEncoder:
    """Encodes texts using a function that maps strings to packed token ids.

    If `by_word` is set, texts are split into words and only cache misses are passed to the function.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], by_word: bool):
        self._encode = encode
        self._by_word = by_word
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text. Texts must be non-null."""
        for row_slice in slices_by_size(texts, _SLICE_BYTES):
            if self._by_word:
                yield from self._word_by_word(texts[row_slice].cast(pa.large_string()))
            else:
                packed = self._encode(texts[row_slice].tolist())
                yield from (np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in packed)
        # Release unused memory, since the worker process is reused for other tasks.
        pa.default_memory_pool().release_unused()

    def _word_by_word(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        offsets, data = get_offsets_and_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        dict_encoded = words.dictionary_encode()
        id_offsets, ids = get_offsets_and_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        text_starts = (
            id_offsets[np.searchsorted(boundaries, offsets[1:-1])]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_ID_DTYPE), text_starts)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. Misses are encoded in sorted order and cached."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        miss_indices = miss_indices[
            pc.sort_indices(words.take(miss_indices)).to_numpy()
        ]
        index_batches = np.split(
            miss_indices,
            range(_NEW_WORDS_AT_ONCE, len(miss_indices), _NEW_WORDS_AT_ONCE),
        )
        word_batches = (
            words.take(indices).to_numpy(zero_copy_only=False).tolist()
            for indices in index_batches
        )
        new_ids = [
            pa.array(self._encode(batch), pa.large_binary()) for batch in word_batches
        ]
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), *new_ids])

        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def valid_utf8_text() -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


@functools.lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> BatchEncoder:
    """Return a per-process `tokenizers` encoder that does not truncate, pad or add special tokens."""
    tokenizer = Tokenizer.from_str(file.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    definition = file.definition()
    model = tokenizer.model
    by_word = supports_per_word_encoding(definition)
    should_lowercase = {"type": "Lowercase"} in _list_steps(
        definition["normalizer"], "normalizers"
    )
    should_strip_spaces = by_word and not tokenizer.pre_tokenizer.pre_tokenize_str(" ")

    def encode(text: str) -> bytes:
        if by_word and _PLAIN_WORD.fullmatch(text):
            # Fast path: skip normalization and pre-tokenization, which dominate the library's runtime.
            word = text.lower() if should_lowercase else text
            word = word.lstrip() if should_strip_spaces else word
            byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
            ids = [token.id for token in model.tokenize(byte_level_word)]
        else:
            ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return BatchEncoder(lambda texts: list(map(encode, texts)), by_word)


def supports_per_word_encoding(definition: dict) -> bool:
    """Check whether per-word encoding is known to produce the same ids as whole-text encoding."""
    normalizers = _list_steps(definition["normalizer"], "normalizers")
    match _list_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_into_words = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_into_words = pattern == _WORD_END_PATTERN
        case _:
            splits_into_words = False
    return (
        splits_into_words
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(map(_is_word_local_token, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and data bytes of a large string or large binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _list_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _is_word_local_token(token: dict) -> bool:
    content = np.frombuffer(token["content"].encode(), np.uint8)
    is_context_sensitive = any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    is_plain = _PLAIN_WORD.fullmatch(token["content"] + "a")
    return not (
        is_context_sensitive
        or is_plain
        or len(_find_word_boundaries(content, np.empty(0, int)))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _build_boundary_table().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    after_multibyte = boundaries[
        (boundaries > 1) & (np.append(np.uint8(0), data)[boundaries] > 0x7F)
    ]
    suffixes = (
        data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
    )
    within_whitespace = np.setdiff1d(
        after_multibyte[np.isin(suffixes, _unicode_space_suffixes())], text_offsets
    )
    return np.delete(boundaries, np.searchsorted(boundaries, within_whitespace))


@functools.cache
def _build_boundary_table() -> np.ndarray:
    """Build a table of byte pairs where whitespace starts or a comma or period follows a letter."""
    is_space, is_letter, is_punctuation = (
        np.array([predicate(bytes([byte])) for byte in range(256)])
        for predicate in (bytes.isspace, bytes.isalpha, b",.".__contains__)
    )
    return np.outer(~is_space, is_space) | np.outer(is_letter, is_punctuation)


@functools.cache
def _unicode_space_suffixes() -> list[int]:
    """Return the last two UTF-8 bytes of each non-ASCII whitespace character."""
    spaces = filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1)))
    return [int.from_bytes(space.encode()[-2:], "big") for space in spaces]
