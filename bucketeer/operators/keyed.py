"""Keyed store semantics: last write wins per key, and conflicts between writes.

The store's key is ``(minute, interaction_time)``. Among a key's writes with
the largest ``writetime``, every column takes its largest value (text by UTF-8
bytes, null lowest); older writes never contribute. This is one hash-shuffled
aggregation with map-side partial aggregation: ``max(struct(writetime, col))``
orders first by write time, then by the column, so a key with many retries
(even a third of the log) is collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_KEY = ("minute", "interaction_time")
STORE_VALUE_COLUMNS = ("processtime", "value", "saverid", "host")


def last_write_wins(df: DataFrame, key: Sequence[str] = STORE_KEY, order_col: str = "writetime",
                    value_cols: Sequence[str] = STORE_VALUE_COLUMNS, count_col: str | None = "writes") -> DataFrame:
    """One row per key; each value column is its largest value among the newest writes.

    ``count_col`` is the number of writes; rows that already carry it are added up.
    """
    aggs = [F.max(F.struct(F.col(order_col).alias("o"), F.col(c).alias("v")))["v"].alias(c) for c in value_cols]
    aggs.append(F.max(order_col).alias(order_col))
    if count_col:
        aggs.append((F.sum(count_col) if count_col in df.columns else F.count(F.lit(1))).alias(count_col))
    return df.groupBy(*key).agg(*aggs)


def key_conflicts(df: DataFrame, key: Sequence[str] = STORE_KEY, order_col: str = "writetime") -> DataFrame:
    """Keys with two or more distinct rows, classified as retry, tie or overwrite."""
    distinct_rows = df.distinct()
    per_time = distinct_rows.groupBy(*key, order_col).agg(F.count(F.lit(1)).alias("n_at"))
    per_key_time = per_time.groupBy(*key).agg(
        F.sum("n_at").alias("distinct_rows"),
        F.max(F.struct(F.col(order_col).alias("t"), F.col("n_at").alias("n")))["n"].alias("n_top"),
        F.max(order_col).alias("top_writetime"),
    ).filter(F.col("distinct_rows") >= 2)
    values = distinct_rows.groupBy(*key).agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"))
    return (
        per_key_time.join(values, list(key))
        .select(*key, F.col("distinct_rows").cast("long"), F.col("distinct_values").cast("long"),
                "top_writetime", (F.col("n_top") >= 2).alias("tie_at_top"))
        .withColumn("kind", F.when(F.col("distinct_values") == 1, "retry")
                    .when(F.col("tie_at_top"), "tie").otherwise("overwrite"))
    )
