"""Ordered scans within groups that stay balanced when one group is huge.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to one task,
so a hot bucket or a busy source task becomes one straggler holding a large
share of the data. ``scan_sorted`` instead:

1. range-partitions the rows on the whole key ``(g, o)``, which splits a hot
   group over many pieces, and writes that layout with a running row number to
   the shared folder;
2. finds the groups that continue from one piece into the next (fewer than there
   are pieces) and puts a copy of the last row before each break in front of the
   next piece, with the number of rows that came before;
3. runs a window within each piece, which so starts where the last one ended.

Rows with an identical key always fall in the same piece, so ties never
straddle pieces. Everything runs in built-in functions: values of any type come
back exactly, and no row passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bucketeer.operators.common import range_partitioned
from bucketeer.session import fresh_folder

Order = Sequence[tuple[str, bool]]

# Working columns: running row number (the piece in its upper bits), piece, rows before it, and carried copies.
_ROW, _PIECE, _BEFORE, _CARRIED = "_scan_row", "_scan_piece", "_scan_before", "_scan_carried"


def _sort_exprs(group_cols: Sequence[str], order: Order) -> list[Column]:
    exprs = [F.col(g).asc_nulls_first() for g in group_cols]
    for name, descending in order:
        exprs.append(F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first())
    return exprs


def scan_sorted(df: DataFrame, group_cols: Sequence[str], order: Order, *,
                position: str | None = None, rank: str | None = None,
                previous: Sequence[str] = (), previous_prefix: str = "prev_") -> DataFrame:
    """Add position / rank / previous-row columns within ``group_cols`` in ``order``.

    ``order`` lists ``(column, descending)`` pairs; nulls sort last when
    descending and first when ascending. ``group_cols`` may be empty for one
    global ordering. The position is 1-based; tied rows share the smallest
    position as their rank.
    """
    laid_out = _lay_out(df, _sort_exprs(group_cols, order))
    kept = {*group_cols, *previous, *(name for name, _ in order)}
    carried = laid_out.join(F.broadcast(_breaks(laid_out, group_cols)), _ROW).select(
        *[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        _ROW, F.col("next_piece").alias(_PIECE), _BEFORE, F.lit(True).alias(_CARRIED))
    rows = laid_out.withColumn(_BEFORE, F.lit(0).cast("long")).withColumn(_CARRIED, F.lit(False)).unionByName(carried)

    within = Window.partitionBy(_PIECE, *group_cols).orderBy(_ROW)
    place = F.row_number().over(within) + F.first(_BEFORE).over(within)
    ties = F.struct(*[F.col(name) for name, _ in order])
    rows = rows.select(
        *df.columns, _PIECE, _ROW, _CARRIED, place.cast("long").alias("_scan_place"),
        *([F.coalesce(F.lag(ties).over(within).eqNullSafe(ties), F.lit(False)).alias("_scan_tied")] if rank else []),
        *[F.lag(c).over(within).alias(previous_prefix + c) for c in previous])
    first_of_ties = F.last(F.when(~F.col("_scan_tied"), F.col("_scan_place")), ignorenulls=True).over(within) if rank else None
    return rows.select(
        *df.columns, _CARRIED, *([F.col("_scan_place").alias(position)] if position else []),
        *([first_of_ties.alias(rank)] if rank else []), *[previous_prefix + c for c in previous],
    ).where(~F.col(_CARRIED)).drop(_CARRIED)


def _lay_out(df: DataFrame, order: list[Column]) -> DataFrame:
    """Write the rows range-partitioned and sorted, and read them back with their row number and piece."""
    spark = df.sparkSession
    folder = fresh_folder(spark, "ordered")
    range_partitioned(df, *order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias(_ROW)).write.parquet(folder)
    written = spark.read.schema(StructType([*df.schema.fields, StructField(_ROW, LongType())])).parquet(folder)
    return written.withColumn(_PIECE, F.shiftright(_ROW, 33))


def _breaks(laid_out: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each piece that goes on with a group: the group's last row before it and how many come before that one."""
    pieces = laid_out.groupBy(_PIECE, *group_cols).agg(F.count(F.lit(1)).alias("n"), F.max(_ROW).alias("last"))
    so_far = Window.partitionBy(*group_cols).orderBy(_PIECE)
    return pieces.select(
        F.col("last").alias(_ROW), F.lead(_PIECE).over(so_far).alias("next_piece"),
        (F.sum("n").over(so_far) - 1).alias(_BEFORE)).where("next_piece is not null")
