"""Small building blocks shared by the reports: scalars, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str, spread_col: Column, spreads: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``rank_col``.

    Two rounds keep a hot group from landing in one task: the group is first
    split ``spreads`` ways by ``spread_col`` (a hash of a unique row field) and
    each slice keeps its own top ``k``; the final round ranks at most
    ``k * spreads`` candidates per group. ``order`` must break all ties for the
    result to be exact.
    """
    slice_col = F.pmod(F.xxhash64(spread_col), F.lit(spreads))
    first = (df.withColumn("_slice", slice_col)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_r", "_slice"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .filter(F.col(rank_col) <= k))


# Session setting that fixes the number of range partitions of the library's sorts.
SORT_PARTITIONS_SETTING = "bucketeer.sort.partitions"


def range_partitions(df: DataFrame) -> int | None:
    """The range partition count for a global sort of ``df``, or None for the session default.

    By default sorts use ``spark.sql.shuffle.partitions`` (coalesced by
    adaptive execution when small). Range partitions cannot be split at run
    time, so for very large inputs set ``bucketeer.sort.partitions`` to about
    input bytes / 256 MB; the count is read from the session without running
    anything.
    """
    value = df.sparkSession.conf.get(SORT_PARTITIONS_SETTING, None)
    return int(value) if value else None


def range_partitioned(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` range-partitioned on ``order`` with the configured partition count."""
    n = range_partitions(df)
    return df.repartitionByRange(n, *order) if n else df.repartitionByRange(*order)
