"""Readers for the landing area, where files from the three feeds arrive for ingestion.

Two layouts share one interface: a directory of raw files, or the same files packed into Parquet
tables, which avoids listing and opening millions of small objects.

In both layouts, a feed is read as rows with `source_file` (the path relative to the landing area)
and `landed_at`, followed by the content:

* POS feed: `record_no` and `line`, one row per line of text;
* sensor feed: `file_text`, one row per file, since JSON must be validated as a whole;
* order feed: `row_no` and the exported fields, one row per record.

An unreadable file produces a single row, numbered 0, with the error in the `damage` column.
"""

import bz2
import gzip
import io
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse import schemas
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import ship_package, repartition_to_cores
from tillhouse.schemas import ERP, IOT, POS, Feed
from tillhouse.sources import folders, order_exports
from tillhouse.sources.folders import ALL_FILES_OPTIONS, Folder, escape_glob
from tillhouse.sources.records import CORRUPTION_COLUMN

# Suffixes of files that are still being uploaded.
UPLOAD_SUFFIXES = (".tmp", ".part", ".partial", ".upload", ".inprogress")

_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}


class Landing(ABC):
    """Base class for landing areas. The root must exist, but a feed may have no files yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no landing area at {self.path}")

    @abstractmethod
    def watch(self, feed: Feed, options: Mapping[str, Any]) -> DataFrame:
        """Stream a feed's existing and new files. Pass each micro-batch to `unpack`."""

    @abstractmethod
    def unpack(
        self, feed: Feed, df: DataFrame, get_files: Callable[[], DataFrame]
    ) -> DataFrame:
        """Convert a micro-batch's rows and file list into input for the feed's parser."""

    def splits_files(self, feed: Feed) -> bool:
        """Return whether one file's rows can span multiple micro-batches."""
        return False

    @abstractmethod
    def file_names(self, feed: Feed) -> DataFrame:
        """Return one `source_file` row per file in a feed, including empty files."""

    @abstractmethod
    def landing_times(self, feed: Feed) -> DataFrame:
        """Return the `landed_at` timestamps of a feed's content, possibly with duplicates."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """List the path, size and modification time of landed objects, loadable or not."""

    def _pattern(self, entry: str) -> str:
        """Build a glob, since streams reject a literal path to a file or a missing directory."""
        return f"{escape_glob(self.path)}/{{{entry}}}"

    def _read(self, reader: DataFrameReader, entry: str) -> DataFrame:
        return reader.load([self._pattern(entry)] if self.folder.has(entry) else [])


class FolderLanding(Landing):
    """A landing area of raw files under `pos/`, `iot/` and `parquet/`, with any file names.

    Files must appear atomically: upload with one of the `upload_suffixes`, or with a name that Spark
    treats as hidden (a leading dot or underscore), then rename.
    """

    _SUBFOLDERS = {POS.name: "pos", IOT.name: "iot", ERP.name: "parquet"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        upload_suffixes: Sequence[str] = UPLOAD_SUFFIXES,
    ):
        super().__init__(spark, path)
        suffixes = F.lit([suffix.lower() for suffix in upload_suffixes]).cast(
            "array<string>"
        )
        self._is_whole = ~F.exists(
            suffixes, lambda suffix: F.lower("source_file").endswith(suffix)
        )

    def watch(self, feed: Feed, options: Mapping[str, Any]) -> DataFrame:
        pattern = self._pattern(self._SUBFOLDERS[feed.name])
        files_df = folders.read_file_stream(
            self.spark, pattern, {**ALL_FILES_OPTIONS, **options}
        )
        return files_df.select("path", *self._provenance())

    def unpack(
        self, feed: Feed, df: DataFrame, get_files: Callable[[], DataFrame]
    ) -> DataFrame:
        spark = df.sparkSession
        # Safe to collect: one row per file in the micro-batch, no more than the checkpoint lists.
        paths = [row.path for row in df.filter(self._is_whole).select("path").collect()]
        empty_files_df = (
            get_files()
            .select(self._provenance("path", F.timestamp_millis("timestamp")))
            .filter(self._is_whole)
            .join(df, "source_file", "left_anti")
        )
        if feed == ERP:
            contents_df = self._contents(spark, paths).drop("path")
            empty_contents_df = empty_files_df.withColumn("content", F.lit(b""))
            return order_exports.unpack_files(contents_df.union(empty_contents_df))

        errors = self._damaged_archives(spark, paths)
        valid_paths = [escape_glob(path) for path in paths if path not in errors]
        text_df = spark.read.text(
            valid_paths, wholetext=feed == IOT, recursiveFileLookup=True
        ).select(
            *self._provenance(),
            F.col("_metadata.file_block_start").alias("split"),
            "value",
        )
        placeholder_df = empty_files_df.withColumn(
            CORRUPTION_COLUMN, F.lit(None).cast("string")
        )
        if errors:
            errors_df = spark.createDataFrame(
                list(errors.items()), ["path", CORRUPTION_COLUMN]
            )
            corrupt_df = self._contents(spark, errors).join(errors_df, "path")
            placeholder_df = placeholder_df.union(
                corrupt_df.select(placeholder_df.columns)
            )
        placeholder_df = placeholder_df.withColumns(
            {"record_no": F.lit(0), "value": F.lit("")}
        )
        landed_df = (
            _number_lines(text_df) if feed == POS else repartition_to_cores(text_df)
        )
        combined_df = landed_df.unionByName(placeholder_df, allowMissingColumns=True)
        return combined_df.withColumnRenamed(
            "value", "line" if feed == POS else "file_text"
        )

    def file_names(self, feed: Feed) -> DataFrame:
        # A scan returns no rows for empty files, so use its input file list, kept in the JVM.
        scan_df = self._read(
            _binary_file_reader(self.spark), self._SUBFOLDERS[feed.name]
        )
        jvm = self.spark._jvm
        paths = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                scan_df._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return (
            DataFrame(paths.toDF(), self.spark)
            .select(self._name("value"))
            .filter(self._is_whole)
        )

    def landing_times(self, feed: Feed) -> DataFrame:
        files_df = self._read(
            _binary_file_reader(self.spark), self._SUBFOLDERS[feed.name]
        )
        return files_df.select(self._provenance()).select("landed_at")

    def listing(self) -> DataFrame:
        name, mtime = self._provenance()
        files_df = _binary_file_reader(self.spark).load(escape_glob(self.path))
        return files_df.select(name, "length", mtime).toDF(
            *schemas.LANDING_LISTING.names
        )

    def _contents(self, spark: SparkSession, paths: Collection[str]) -> DataFrame:
        files_df = _binary_file_reader(spark).load(
            [escape_glob(path) for path in paths]
        )
        return files_df.select("path", *self._provenance(), "content")

    def _damaged_archives(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> dict[str, str]:
        """Map the path of each compressed file that would fail Spark's reader to its error."""
        archives = [path for path in paths if path.endswith(tuple(_DECOMPRESSORS))]
        if not archives:
            return {}
        ship_package(spark)
        error_col = F.arrow_udf(_detect_archive_corruption, "string")("path", "content")
        results = self._contents(spark, archives).select("path", error_col).collect()
        return {path: error for path, error in results if error}

    def _provenance(
        self, uri_col: str = "_metadata.file_path", mtime: Column | None = None
    ) -> list[Column]:
        mtime = F.col("_metadata.file_modification_time") if mtime is None else mtime
        return [self._name(uri_col), mtime.cast("timestamp_ntz").alias("landed_at")]

    def _name(self, uri_col: str) -> Column:
        root = re.sub(folders.SCHEME_AND_HOST_PATTERN, "", self.path).rstrip("/")
        return F.substr(folders.uri_to_path(uri_col), F.lit(len(root) + 2)).alias(
            "source_file"
        )


class PackedLanding(Landing):
    """A landing area packed into `<name>.parquet` tables: `pos_files` and `iot_files` (one row per
    file), `erp_exports` (one row per record) and `landing_listing`."""

    TABLES = {POS.name: "pos_files", IOT.name: "iot_files", ERP.name: "erp_exports"}

    def watch(self, feed: Feed, options: Mapping[str, Any]) -> DataFrame:
        reader = _packed(feed, self.spark.readStream).options(
            **ALL_FILES_OPTIONS, **options
        )
        return reader.load(self._pattern(f"{self.TABLES[feed.name]}.parquet"))

    def unpack(
        self,
        feed: Feed,
        df: DataFrame,
        get_files: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        if feed != POS:
            return repartition_to_cores(df)
        lines = F.posexplode(F.split("file_text", r"\r\n|\r|\n")).alias("index", "line")
        return df.select("source_file", "landed_at", lines).select(
            "source_file", "landed_at", (F.col("index") + 1).alias("record_no"), "line"
        )

    def splits_files(self, feed: Feed) -> bool:
        return feed == ERP

    def table(self, feed: Feed) -> DataFrame:
        """Read a feed's entire packed table without unpacking it."""
        return self._read(
            _packed(feed, self.spark.read), f"{self.TABLES[feed.name]}.parquet"
        )

    def file_names(self, feed: Feed) -> DataFrame:
        return self.table(feed).select("source_file").distinct()

    def landing_times(self, feed: Feed) -> DataFrame:
        return self.table(feed).select("landed_at")

    def listing(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.LANDING_LISTING)
        return reader.parquet(f"{self.path}/landing_listing.parquet")


def open_landing(spark: SparkSession, path: str) -> Landing:
    """Open the landing area at `path`, detecting its layout."""
    folder = Folder(spark, path)
    tables = [*PackedLanding.TABLES.values(), "landing_listing"]
    is_packed = any(folder.has(f"{table}.parquet") for table in tables)
    return PackedLanding(spark, path) if is_packed else FolderLanding(spark, path)


def _packed(
    feed: Feed, reader: DataFrameReader | DataStreamReader
) -> DataFrameReader | DataStreamReader:
    schema = schemas.PACKED_ORDER if feed == ERP else schemas.PACKED_TEXT_FILE
    return reader.format("parquet").schema(schema)


def _binary_file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True)


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file.

    A large file is read in splits by multiple tasks. IDs are consecutive within a split, so a line
    number is its ID plus a per-split offset that accounts for the lines in preceding splits.
    """
    lines_df = text_df.withColumn("line_id", F.monotonically_increasing_id())
    splits_df = lines_df.groupBy("source_file", "split").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offsets_df = splits_df.select(
        "source_file", "split", (last_line_no - F.col("last_id")).alias("shift")
    )
    record_no = (F.col("line_id") + F.col("shift")).alias("record_no")
    joined_df = join_per_key(lines_df, offsets_df, ["source_file", "split"])
    return joined_df.select("source_file", "landed_at", record_no, "value")


def _detect_archive_corruption(paths: pa.Array, contents: pa.Array) -> pa.Array:
    def get_decompression_error(path: str, content: pa.Scalar) -> str | None:
        try:
            with _DECOMPRESSORS[path[path.rindex(".") :]](
                io.BytesIO(content.as_py())
            ) as stream:
                while stream.read(1 << 20):
                    pass
        except (EOFError, OSError, zlib.error) as error:
            return repr(error)
        return None

    return pa.array(
        list(map(get_decompression_error, paths.tolist(), contents)), pa.string()
    )
