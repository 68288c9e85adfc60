"""Shared helpers: intermediate tables, Arrow batches of text and bounded membership filters."""

from __future__ import annotations

import ctypes
import inspect
import os
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.session import fresh_folder, ship_package

#: Largest membership filter sent to executors, in bits (64 MiB).
MAX_FILTER_BITS = 1 << 29
#: Cells of a filter are merged in segments of this many bits.
SEGMENT_BITS = 1 << 20

#: Bytes of a batch of rows handed to Python. Texts are unpacked there, which takes several times as much.
BATCH_BYTES = 8 << 20

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def prepare_python(spark: SparkSession) -> None:
    """Let executors run this package's functions, on batches small enough for any length of text."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def frees_memory(work: Callable) -> Callable:
    """``work`` as a task's function that gives unused memory back to the system after each batch and at its end.

    Spark's Python workers wait for further tasks, and would otherwise hold on to
    as much memory as any earlier task of theirs needed.
    """
    def trim() -> None:
        if hasattr(ctypes.CDLL(None), "malloc_trim"):
            ctypes.CDLL(None).malloc_trim(0)

    def trimmed(batches):
        for batch in batches:
            yield batch
            del batch
            trim()

    @wraps(work)
    def every(batches):
        yield from work(trimmed(batches))
        trim()

    @wraps(work)
    def one(rows):
        made = work(rows)
        trim()
        return made

    return every if inspect.isgeneratorfunction(work) else one


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder on shared storage and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def filter_bits(rows: int, bits_per_row: int = 16) -> int:
    """A power of two of bits for a filter over so many rows, at most MAX_FILTER_BITS."""
    return min(MAX_FILTER_BITS, max(SEGMENT_BITS, 1 << (max(1, rows) * bits_per_row - 1).bit_length()))


def key_filter(keys: DataFrame, rows: int, repeated: bool = False) -> Broadcast:
    """A bitmap of the cells that the 64-bit hashes in the single column of ``keys`` fall into.

    With ``repeated``, only cells that two or more rows share are set, so every
    hash that occurs twice is found; a hash that occurs once is found only if
    another shares its cell. The bitmap never exceeds MAX_FILTER_BITS: beyond
    it more rows are found in vain, which costs time and never a right answer.
    """
    prepare_python(keys.sparkSession)
    bits = filter_bits(rows)

    @frees_memory
    def cells_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.sort(_cells(batch.column(0).to_numpy(zero_copy_only=False), bits))
            segments, starts = np.unique(cells // SEGMENT_BITS, return_index=True)
            packed = [x.astype(np.uint32).tobytes() for x in np.split(cells % SEGMENT_BITS, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), pa.array(packed, pa.binary())],
                                             ["segment", "cells"])

    @frees_memory
    def segment_bitmap(group: pa.Table) -> pa.Table:
        count = np.zeros(SEGMENT_BITS, np.uint8)
        for packed in group.column("cells").to_pylist():
            cells, n = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
            count[cells] = np.minimum(2, count[cells] + np.minimum(n, 2))
        bitmap = np.packbits(count >= (2 if repeated else 1)).tobytes()
        return pa.table({"segment": group.column("segment")[:1], "bitmap": pa.array([bitmap], pa.binary())})

    found = keys.mapInArrow(cells_by_segment, "segment int, cells binary").groupBy("segment").applyInArrow(
        segment_bitmap, "segment int, bitmap binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    width = SEGMENT_BITS // 8
    for row in found.collect():  # MAX_FILTER_BITS at most, in one job instead of one for each partition
        bitmap[row.segment * width:(row.segment + 1) * width] = np.frombuffer(row.bitmap, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def in_filter(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes fall into a set cell of a key_filter bitmap."""
    cells = _cells(hashes, len(bitmap) * 8)
    return (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes.astype(np.int64) & (bits - 1)).astype(np.int64)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join each row to the one row of its group without gathering a large group in one task.

    ``groups`` has one row per ``key`` with the group's row count in ``size``. At
    most a thousand groups can hold over a thousandth of ``total`` rows each, so
    those are broadcast; only rows of other groups are shuffled. Rows without a
    group are dropped.
    """
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(groups, key))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)
