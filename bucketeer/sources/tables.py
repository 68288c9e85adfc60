"""Explicit schemas and readers for the store's tables and logs.

Every reader passes its schema, so no job depends on inference: a file whose
column types drift fails at read time instead of silently changing a job's
types, and a missing column reads as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bucketeer.session import use_utc

# The store's write log: one row per insert a saver made.
SAVER_WRITES = T.StructType([
    T.StructField("minute", T.StringType()),
    T.StructField("processtime", T.StringType()),
    T.StructField("interaction_time", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("saverid", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("writetime", T.LongType()),
])

# Source tuples as they landed, redelivered copies included.
EMITTED_TUPLES = T.StructType([
    T.StructField("tuple_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# Worker log lines, re-shipped copies included.
WORKER_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Log lines of traced tuples, re-shipped copies included.
TUPLE_TRACE = T.StructType([
    T.StructField("trace_id", T.LongType()),
    T.StructField("tuple_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Host registry.
WORKER_HOSTS = T.StructType([
    T.StructField("host_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("rack", T.StringType()),
    T.StructField("retired_at", T.TimestampType()),
])

# Declared stream graphs, one row per edge.
TOPOLOGY_EDGES = T.StructType([
    T.StructField("topology", T.StringType()),
    T.StructField("from_node", T.StringType()),
    T.StructField("to_node", T.StringType()),
    T.StructField("grouping", T.StringType()),
    T.StructField("to_parallelism", T.IntegerType()),
])

SCHEMAS = {
    "saver_writes": SAVER_WRITES,
    "emitted_tuples": EMITTED_TUPLES,
    "worker_log": WORKER_LOG,
    "tuple_trace": TUPLE_TRACE,
    "worker_hosts": WORKER_HOSTS,
    "topology_edges": TOPOLOGY_EDGES,
}


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file of a table in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its explicit schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def saver_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's write log."""
    return read_table(spark, tables_dir, "saver_writes")


def emitted_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed source tuples."""
    return read_table(spark, tables_dir, "emitted_tuples")


def worker_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker log lines."""
    return read_table(spark, tables_dir, "worker_log")


def tuple_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines of traced tuples."""
    return read_table(spark, tables_dir, "tuple_trace")


def worker_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host registry."""
    return read_table(spark, tables_dir, "worker_hosts")


def topology_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared stream graph edges."""
    return read_table(spark, tables_dir, "topology_edges")


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files as a stream with the table's schema."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder as a stream, be it a single file or a folder of files."""
    # A stream takes a single file only from a path with a pattern.
    return read_stream(spark, table_path(tables_dir, f"{{{name}}}"), name)
