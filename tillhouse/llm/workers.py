"""Running this package's Arrow functions on the executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import ship_package

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 3 << 20


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """The rows that `function` makes of each partition's Arrow batches."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def apply_arrow_udf(
    function: Callable[..., pa.Array], data_type: str, *columns: Column
) -> Column:
    """A column that `function` computes from Arrow arrays. Other columns stay in the JVM.

    Spark sizes its batches for short rows, so they are handed over a few MB at a time.
    """

    def in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            rows = len(arrays[0])
            size = sum(array.nbytes for array in arrays)
            step = rows // (size // _SLICE_BYTES + 1) + 1
            for start in range(0, rows, step):
                yield function(*(array[start : start + step] for array in arrays))

    in_slices.__name__ = function.__name__
    ship_package(SparkSession.active())
    return F.arrow_udf(in_slices, data_type)(*columns)


def iter_values(array: pa.Array) -> Iterator:
    """The values one at a time, so that a batch of texts is never held twice."""
    return (value.as_py() for value in array)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of rows of at most `max_bytes`. A longer text is a range by itself."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, before + max_bytes, side="right"))
        )
        yield slice(start, stop)
        start = stop
