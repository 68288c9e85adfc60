"""The time-bucketed store as Parquet tables in the catalog.

* ``bootstrap_table`` creates the database and a day-partitioned table if
  missing and checks that an existing table has the expected columns; a
  mismatch is an error, never printed and ignored.
* ``append_rows`` appends by column name, never overwriting.
* ``newest_first`` lays rows out by save day and bucket text, newest first
  inside each bucket. The range partitioning covers the whole sort key, so a
  hot bucket is split over consecutive files instead of one writer task;
  every file still holds its bucket rows together and in order. Buckets are
  never directories (one folder per second would mean millions of folders).
* ``insert_new_keys`` appends only rows whose key is not stored yet, reading
  just the touched day partitions, so a rerun or a replayed batch adds nothing.
* ``upsert_days`` merges rows into the touched days under last-write-wins and
  ``compact_day`` rewrites one day to one row per key. Both write the new day
  into a fresh folder and then point the catalog partition at it, so readers
  see the old day or the new one, never a half-written one. Replaced folders
  are left in place for a later clean-up. One writer per table at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.functions.timeuuid import uuid_instant
from bucketeer.operators.common import range_partitioned
from bucketeer.operators.keyed import STORE_KEY, STORE_VALUE_COLUMNS, last_write_wins

# Columns of the store's table, in declaration order (partition column last).
STORE_COLUMNS = [
    ("minute", "STRING"), ("processtime", "STRING"), ("interaction_time", "STRING"), ("value", "STRING"),
    ("saverid", "STRING"), ("host", "STRING"), ("writetime", "BIGINT"), ("save_date", "DATE"),
]

# Store columns with the save instant kept beside the key.
STORE_COLUMNS_WITH_INSTANT = STORE_COLUMNS[:-1] + [("saved_at", "TIMESTAMP"), ("save_date", "DATE")]

# Rows written by a tag-and-store graph.
PIPELINE_COLUMNS = [
    ("seq", "BIGINT"), ("route", "INT"), ("minute", "STRING"), ("processtime", "STRING"),
    ("interaction_time", "STRING"), ("value", "STRING"), ("saverid", "STRING"), ("host", "STRING"),
    ("saved_at", "TIMESTAMP"), ("save_date", "DATE"),
]

_TYPE_NAMES = {"STRING": "string", "BIGINT": "bigint", "INT": "int", "DATE": "date", "TIMESTAMP": "timestamp",
               "DOUBLE": "double", "BOOLEAN": "boolean"}


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def save_date_of_key() -> Column:
    """The UTC day of the instant inside a version-1 key."""
    return F.to_date(uuid_instant(F.col("interaction_time")))


def bootstrap_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], location: str,
                    partition_by: Sequence[str] = ("save_date",)) -> None:
    """Create ``database.table`` if missing; raise if an existing table has other columns."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    cols = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(table)} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    actual = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]
    expected = [(name, _TYPE_NAMES.get(kind.upper(), kind.lower())) for name, kind in columns]
    if actual != expected:
        raise ValueError(f"table {table} exists with columns {actual}, expected {expected}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table lives in."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def newest_first(df: DataFrame, day_col: str = "save_date") -> DataFrame:
    """Order rows by day and bucket text, newest first inside each bucket."""
    has_instant = "saved_at" in df.columns
    x = df if has_instant else df.withColumn("saved_at", uuid_instant(F.col("interaction_time")))
    order = [F.col(day_col).asc_nulls_first(), F.col("minute").asc_nulls_first(), F.col("saved_at").desc_nulls_last(),
             F.col("interaction_time").desc_nulls_last()]
    x = range_partitioned(x, *order).sortWithinPartitions(*order)
    return x if has_instant else x.drop("saved_at")


def append_rows(df: DataFrame, target: str | None, fmt: str = "parquet", partition_by: Sequence[str] = ("save_date",),
                options: dict[str, str] | None = None) -> None:
    """Append rows to a catalog table (columns matched by name) or, if ``target`` has a slash, to a folder in ``fmt``.

    Without a target, the rows go to the external store that ``options`` name
    (host, keyspace, table and so on) through the connector ``fmt``. A table
    that doesn't exist is an error.
    """
    spark = df.sparkSession
    if target is None:
        df.write.mode("append").format(fmt).options(**(options or {})).save()
    elif "/" in target:
        df.write.mode("append").format(fmt).options(**(options or {})).partitionBy(*partition_by).save(target)
    elif spark.catalog.tableExists(target):
        df.select(*spark.table(target).columns).write.insertInto(target)
    else:
        raise ValueError(f"table {target} does not exist")


def claim_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Claim a batch id for these rows, or raise if it was claimed for others.

    The claim is a file with a digest of the rows. A file system creates it for one
    writer only, so of two writers with different rows the second one fails.
    """
    spark = rows.sparkSession
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.bit_xor(F.xxhash64(*rows.columns))).first()
    digest = " ".join(map(str, found))
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, str(batch_id))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        claim = files.create(path, False)
    except Py4JJavaError:
        if not files.exists(path):
            raise
        held = spark.read.text(path.toString()).first()
        if held is None or held[0] != digest:
            raise ValueError(f"batch {batch_id} was applied with other rows") from None
        return
    claim.write(bytearray(digest.encode()))
    claim.close()


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite the partitions of ``table`` that the rows fall into, and no others."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        newest_first(df).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def touched_days(df: DataFrame, day_col: str = "save_date") -> list:
    """The distinct days of a batch (a short list: days spanned by the batch)."""
    return [r[0] for r in df.select(day_col).distinct().collect()]


def insert_new_keys(df: DataFrame, table: str, key: Sequence[str], day_col: str = "save_date",
                    fixed_days: bool = True) -> None:
    """Append the rows whose key is not in the table yet, reading only the touched days.

    The days come from a first pass that reads only the columns they depend on.
    Without ``fixed_days`` a row's day may change from run to run, so its key is
    looked for in all of them: only key columns are read, and of these only the files
    whose range of the first one overlaps that of the new rows.
    """
    spark = df.sparkSession
    if not fixed_days:
        first, last = df.agg(F.min(key[0]), F.max(key[0])).first()
        existing = spark.table(table).filter(F.col(key[0]).between(first, last)).select(*key)
        fresh = df.join(existing, [df[c].eqNullSafe(existing[c]) for c in key], "left_anti")
        append_rows(newest_first(fresh, day_col) if "minute" in df.columns else fresh, table)
        return
    days = touched_days(df, day_col)
    if not days:
        return
    non_null = [d for d in days if d is not None]
    stored = spark.table(table)
    in_days = F.col(day_col).isin(non_null) if non_null else F.lit(False)
    if None in days:
        in_days = in_days | F.col(day_col).isNull()
    existing = stored.filter(in_days).select(day_col, *key)
    cond = [df[c].eqNullSafe(existing[c]) for c in [day_col, *key]]
    fresh = df.join(existing, cond, "left_anti")
    append_rows(newest_first(fresh, day_col) if "minute" in df.columns else fresh, table)


def swap_partitions(rows: DataFrame, table: str, values: Sequence, column: str = "save_date") -> None:
    """Point the partitions of ``table`` with these values at freshly written rows, laid out as they come.

    Readers see the old rows or the new ones. Replaced folders stay for a later clean-up.
    """
    spark = rows.sparkSession
    folder = os.path.join(table_location(spark, table), "_versions", uuid.uuid4().hex)
    rows.select(*spark.table(table).columns).write.partitionBy(column).parquet(folder)
    for value in values:
        if value is None:
            continue
        target = os.path.join(folder, f"{column}={value}")
        spec = f"{column}='{value}'"
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{target}'")
        spark.sql(f"ALTER TABLE {_quoted(table)} PARTITION ({spec}) SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)


def upsert_days(incoming: DataFrame, table: str, key: Sequence[str] = STORE_KEY,
                value_cols: Sequence[str] = STORE_VALUE_COLUMNS, day_col: str = "save_date") -> list:
    """Merge store rows into the touched days under last-write-wins; returns the days rewritten.

    Rows without a day (keys that carry no instant) must be routed elsewhere
    by the caller. Applying the same rows again changes nothing.
    """
    spark = incoming.sparkSession
    days = [d for d in touched_days(incoming, day_col) if d is not None]
    if not days:
        return []
    columns = spark.table(table).columns
    existing = spark.table(table).filter(F.col(day_col).isin(days)).select(*columns)
    extra = [c for c in columns if c not in (*key, *value_cols, "writetime", day_col)]
    both = existing.unionByName(incoming.filter(F.col(day_col).isNotNull()).select(*columns))
    merged = last_write_wins(both, key=[*key, day_col], value_cols=[*value_cols, *extra], count_col=None)
    swap_partitions(newest_first(merged, day_col), table, days, day_col)
    return days


def compact_day(spark: SparkSession, table: str, day: str, key: Sequence[str] = STORE_KEY,
                value_cols: Sequence[str] = STORE_VALUE_COLUMNS, day_col: str = "save_date") -> None:
    """Rewrite one day partition to one row per key, newest first per bucket; other days untouched."""
    columns = spark.table(table).columns
    rows = spark.table(table).filter(F.col(day_col) == F.lit(day).cast("date")).select(*columns)
    extra = [c for c in columns if c not in (*key, *value_cols, "writetime", day_col)]
    merged = last_write_wins(rows, key=[*key, day_col], value_cols=[*value_cols, *extra], count_col=None)
    swap_partitions(newest_first(merged, day_col), table, [day], day_col)
