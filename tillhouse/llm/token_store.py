"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while large blocks make random access slow. Each
document is therefore stored as a separate frame, and all frames share a dictionary trained on
serialized id arrays, so fetching a document takes one small read. Directory layout::

    dictionary.zstd   the dictionary; empty if there was not enough training data
    frames/*.bin      one zstandard frame per document, in ascending doc_id order
    index/            Parquet: doc_id, start, n_tokens, file, offset, size
    manifest.json     the id dtype and the dictionary and tokenizer hashes; written last

`start` is the total token count of all preceding documents. Each task attempt writes its own file,
and only attempts that Spark commits are indexed, so a lost executor leaves at most an orphan file.
Frames are written through `pyarrow.fs`, so the store must be on a filesystem it supports: a shared
mount, HDFS, S3 or GCS.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored, doc_join_key_columns
from tillhouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizerFile,
    valid_utf8_text,
    library_encoder,
)
from tillhouse.llm.workers import Batches, apply_arrow_udf, map_batches
from tillhouse.sources.folders import Folder

_DICTIONARY_FILE = "dictionary.zstd"
_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, size long"
)

# Only short documents benefit from a dictionary, so longer ones are excluded from training.
_SAMPLE_MAX_BYTES = 8192


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    dictionary_bytes: int = 1 << 16,
    sample_size: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write a token store to the new directory `path`.

    Null and empty texts are stored as just `end_id`. Null ids sort first, ties on id are ordered by
    text hash, and duplicate rows are preserved. Empty input produces an empty store. The dictionary
    is trained on at most `sample_size` short documents and only affects the compressed size.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    serializer = _TokenSerializer(
        tokenizer, end_id, _select_id_dtype(tokenizer, end_id)
    )
    samples = list(serializer.each(_sample_texts(texts_df, sample_size)))
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    folder.write_bytes(_DICTIONARY_FILE, dictionary)

    sort_keys = ["doc_id", doc_join_key_columns()[1]]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index_df = stored(
        _write_frames(sorted_df, folder.path, serializer, dictionary, level)
    )
    _with_global_starts(index_df).write.parquet(f"{folder.path}/index")
    manifest = {
        "id_type": serializer.id_type,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": tokenizer.digest,
    }
    folder.write_text(_MANIFEST_FILE, json.dumps(manifest, indent=2))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and packed `ids` from a token store.

    Filters on the first three columns are pushed down to the index, so only matching frames are read.
    Raises ValueError if the dictionary does not match the hash in the manifest.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    dictionary = folder.read_bytes(_DICTIONARY_FILE)
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary of {folder.path} does not match its hash")
    root = folder.path

    def read_ids(files: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        frames = _read_frames(
            root, zip(files.tolist(), offsets.tolist(), sizes.tolist())
        )
        id_arrays = (
            np.frombuffer(decompress(frame), manifest["id_type"]) for frame in frames
        )
        packed = (ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in id_arrays)
        return pa.array(packed, pa.binary(), size=len(files))

    ids_col = apply_arrow_udf(
        read_ids, "binary", *map(F.col, ("file", "offset", "size"))
    )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")
    return index_df.select("doc_id", "start", "n_tokens", ids_col.alias("ids"))


@dataclass(frozen=True)
class _TokenSerializer:
    tokenizer: TokenizerFile
    end_id: int
    id_type: str

    def each(self, texts: pa.Array) -> Iterator[bytes]:
        end_bytes = np.array([self.end_id], self.id_type).tobytes()
        for ids in library_encoder(self.tokenizer).each(texts):
            yield ids.astype(self.id_type).tobytes() + end_bytes


def _select_id_dtype(tokenizer: TokenizerFile, end_id: int) -> str:
    return "<u2" if max(tokenizer.greatest_id(), end_id) < 1 << 16 else "<u4"


def _sample_texts(texts_df: DataFrame, sample_size: int) -> pa.Array:
    """Collect a hash-based sample of at most `sample_size` distinct short texts."""
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(max(1, texts_df.count() // sample_size))
    )
    candidates_df = texts_df.filter(
        (hash_bucket == 0) & (F.octet_length("text") <= _SAMPLE_MAX_BYTES)
    )
    sample_df = (
        candidates_df.select("text")
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(sample_size)
    )
    return pa.array([row.text for row in sample_df.collect()], pa.string())


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Frames are still valid without a dictionary.
        return b""


def _write_frames(
    texts_df: DataFrame,
    root: str,
    serializer: _TokenSerializer,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    """Write one file per partition and return index entries with a file-relative `start`."""
    bytes_per_id = np.dtype(serializer.id_type).itemsize

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        fs, frames_dir = _resolve_frames_dir(root)
        fs.create_dir(frames_dir)
        filename = f"part-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.bin"
        start = 0
        with fs.open_output_stream(
            f"{frames_dir}/{filename}", buffer_size=1 << 20
        ) as output:
            for batch in chain([first_batch], batches):
                entries = []
                for ids in serializer.each(batch["text"]):
                    frame, n_tokens = compressor.compress(ids), len(ids) // bytes_per_id
                    entries.append(
                        (start, n_tokens, filename, output.tell(), len(frame))
                    )
                    output.write(frame)
                    start += n_tokens
                column_names = ["doc_id", "start", "n_tokens", "file", "offset", "size"]
                yield pa.record_batch(
                    [batch["doc_id"], *map(pa.array, zip(*entries))], names=column_names
                )

    return map_batches(texts_df, write_partition, _INDEX_SCHEMA)


def _with_global_starts(index_df: DataFrame) -> DataFrame:
    """Convert `start` to a global token offset. The unpartitioned window has one row per file."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    file_offsets_df = file_totals_df.select(
        "file", F.sum("tokens").over(preceding_files).alias("before")
    )
    global_start = F.col("start") + F.coalesce("before", F.lit(0))
    global_index_df = index_df.join(file_offsets_df, "file").withColumn(
        "start", global_start
    )
    return global_index_df.select(index_df.columns).sortWithinPartitions("start")


def _read_frames(
    root: str, locations: Iterator[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the frame at each (file, offset, size), coalescing contiguous frames into one read."""
    fs, frames_dir = _resolve_frames_dir(root)
    for filename, file_locations in groupby(locations, itemgetter(0)):
        offsets, sizes = np.array([location[1:] for location in file_locations]).T
        gaps = np.flatnonzero(offsets[1:] != offsets[:-1] + sizes[:-1]) + 1
        with fs.open_input_file(f"{frames_dir}/{filename}") as source:
            for run_offsets, run_sizes in zip(
                np.split(offsets, gaps), np.split(sizes, gaps), strict=True
            ):
                reader = pa.BufferReader(
                    source.read_at(run_sizes.sum(), run_offsets[0])
                )
                yield from map(reader.read, run_sizes.tolist())


def _resolve_frames_dir(root: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path of the frames directory.

    Hadoop does not escape local paths, so `file:` is stripped to avoid parsing them as URIs.
    """
    return FileSystem.from_uri(f"{root.removeprefix('file:')}/frames")
