"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from svmframe.session import scratch_path

#: Text handled at once inside a task, in bytes; longer single texts are handled alone.
CHUNK_BYTES = 1 << 20


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet under the cluster's shared checkpoint folder and reads it back.

    This cuts the lineage at a place every executor can read, so a lost executor costs only
    its running tasks. The shuffle files behind it aren't needed any more; Spark deletes them
    once the driver has collected its garbage, which is asked for here. The new folder's path is
    added to ``made``, for :func:`discard`.
    """
    path = scratch_path(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Deletes folders that :func:`stored` made for steps that are over."""
    context = spark.sparkContext
    for path in made:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """A value that a Python worker keeps from task to task; the code itself is loaded anew with each."""
    kept = sys.modules.setdefault("svmframe_kept_in_worker", ModuleType("svmframe_kept_in_worker"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def with_fields(schema: T.StructType, fields: list[T.StructField]) -> T.StructType:
    """``schema`` plus ``fields``; input columns whose names clash with the new ones are left out."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in new] + fields)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column as one byte array, and the row offsets into it.

    Null rows are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
    data = large.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks_of(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes each, at least one row."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def batches_of(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a record batch whose ``column`` holds about ``limit`` bytes each."""
    if batch.num_rows:
        _, offsets = text_bytes(batch.column(column))
        for at, to in chunks_of(offsets, limit):
            yield batch.slice(at, to - at)


def map_arrow(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with a function of one record batch."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from step(batch)

    return df.mapInArrow(run, schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


class Hasher:
    """Hashes of any stretch of one sequence of 64-bit units, equal for equal stretches.

    Polynomial hashes modulo 2**64 over prefix sums, so a stretch costs a few operations
    however long it is.
    """

    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, units: np.ndarray):
        n = len(units) + 1
        if len(Hasher._up) < n:
            for name, base in (("_up", BASE), ("_down", BASE_INVERSE)):
                steps = np.full(max(n, 1 << 16), base, np.uint64)
                steps[0] = 1
                setattr(Hasher, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(units * Hasher._up[: n - 1], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray, more: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
        """Hashes from ``start`` to ``end``, as if the first unit of each were larger by ``more``."""
        raw = (self.sums[end] - self.sums[start]) * Hasher._down[start] + more
        return mix64(raw + (end - start).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of bytes other than ASCII white space) and the number
    of words before each row; words never cross rows."""
    inside = ~SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_units(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each word, equal for equal words, and the row offsets in words."""
    start, end, rows = word_spans(raw, offsets)
    return Hasher(BYTE_VALUES[raw]).of(start, end), rows
