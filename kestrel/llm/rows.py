"""Column naming and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Arrow's own pool holds on to freed memory; a worker that has seen long texts shouldn't.
pa.set_memory_pool(pa.system_memory_pool())


def col(name: str) -> Column:
    """A column by its exact name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python 4 MB at a time. Each batch exists several times, in the executor
    and in its workers, and Spark's default is 64 MB. The session keeps this setting, as
    results are computed after their operator returns; any other value set there stays."""
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size) == f"{64 << 20}b":
        spark.conf.set(size, "4m")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[list]], fields: list[StructField]
                ) -> DataFrame:
    """mapInArrow for any column names: ``run`` yields lists of arrays, one for each of ``fields``."""
    small_batches(df.sparkSession)
    names = [f"c{k}" for k in range(len(fields))]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in run(batches):
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    out = df.toDF(*[f"c{k}" for k in range(len(df.columns))]).mapInArrow(
        named, StructType([StructField(n, f.dataType) for n, f in zip(names, fields)]))
    return out.toDF(*[f.name for f in fields])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column, and the offset at which each row
    starts (one more offset than rows). Nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int, overlap: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Cut rows into blocks of about ``size`` bytes: (first row, row after the
    last, first byte, byte after the last). A row longer than ``size`` is cut
    into several blocks that share ``overlap`` bytes with the next one."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        if j > i:
            yield i, j, int(offsets[i]), int(offsets[j])
            i = j
            continue
        end = int(offsets[i + 1])
        for lo in range(int(offsets[i]), max(end - overlap, int(offsets[i]) + 1), size):
            yield i, i + 1, lo, min(lo + size + overlap, end)
        i += 1


def whole_rows(offsets: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Cut rows into groups of about ``size`` bytes, a longer row alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)
