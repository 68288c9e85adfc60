"""Traced tuples, external saves, the sharded store and trending words, against reference queries and their laws."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter

from bucketeer.plans import trace_jobs, write_jobs
from bucketeer.session import fresh_folder
from bucketeer.sources.tables import emitted_tuples, saver_writes, tuple_trace
from bucketeer.store.external import read_external, save_difference
from bucketeer.streaming import queries


def test_recovered_rows_are_stored_once_as_the_graph_would(spark, odd_dir):
    tuples, trace = emitted_tuples(spark, odd_dir), tuple_trace(spark, odd_dir)
    table, location = write_jobs.fresh_table(spark, "recovered_test")
    missing = trace_jobs.run_dropped_row_recovery(tuples, trace, table, location, "worker-0/127.0.0.1").count()
    trace_jobs.run_dropped_row_recovery(tuples, trace, table, location, "worker-0/127.0.0.1")
    stored = spark.table(table)
    assert stored.count() == missing > 0
    assert stored.exceptAll(write_jobs.full_pipeline(spark, odd_dir)).count() == 0


def kept_text_store():
    """A store made up for the test: it knows hosts and tables, but neither folders nor partition columns."""

    class KeptText(DataSource):
        @classmethod
        def name(cls):
            return "kept_text"

        def schema(self):
            return "minute string, interaction_time string, value string"

        def reader(self, schema):
            return KeptTextReader(self.options)

        def writer(self, schema, overwrite):
            return KeptTextWriter(self.options)

    class KeptTextReader(DataSourceReader):
        def __init__(self, options):
            self.place = options["host"] + options["table"]

        def read(self, partition):
            import glob
            import json
            for name in glob.glob(self.place + "*.json"):
                with open(name) as file:
                    yield from map(tuple, json.load(file))

    class KeptTextWriter(DataSourceWriter):
        def __init__(self, options):
            self.place = options["host"] + options["table"]

        def write(self, iterator):
            import json
            import uuid

            from pyspark.sql.datasource import WriterCommitMessage
            rows = [[r.minute, r.interaction_time, r.value] for r in iterator]
            if any(r[2] == "refused" for r in rows):
                raise OSError("the store refused a row")
            with open(f"{self.place}{uuid.uuid4().hex}.json", "w") as file:
                json.dump(rows, file)
            return WriterCommitMessage()

    return KeptText


def test_external_saves_add_only_what_is_missing(spark, tmp_path):
    spark.dataSource.register(kept_text_store())
    options = {"host": str(tmp_path) + os.sep, "table": "rows"}

    def rows(*data):
        return spark.createDataFrame(data, "minute string, interaction_time string, value string")

    texts = ["it's \"so\"", "tab\tand\nline\r\n", " outer ", "", None, "Ünïcode"]
    first = rows(*[("m", str(i), text) for i, text in enumerate(texts)])
    save_difference(rows(("other", "key", "stays")), "kept_text", options)
    save_difference(first, "kept_text", options)
    save_difference(first, "kept_text", options)
    held = sorted(map(tuple, read_external(spark, "kept_text", options).collect()), key=repr)
    assert held == sorted([("other", "key", "stays")] + [("m", str(i), text) for i, text in enumerate(texts)], key=repr)
    with pytest.raises(ValueError, match="another row under the key"):
        save_difference(rows(("m", "0", "changed")), "kept_text", options)
    with pytest.raises(Exception, match="refused a row"):
        save_difference(rows(("m", "9", "refused")), "kept_text", options)


def test_shards_are_bounded_ordered_and_stable(spark, odd_dir):
    table, location = write_jobs.fresh_table(spark, "sharded_test")
    tables = [table, f"{table}_shards", f"{table}_quarantine"]
    before = None
    writes = saver_writes(spark, odd_dir)
    untimed = writes.limit(1).withColumn("interaction_time", F.lit("no key"))  # made up: a key without a time
    for _ in range(2):
        write_jobs.run_store_rebucketing(writes.unionByName(untimed), table, location, rows_per_shard=50)
        now = [sorted(map(tuple, spark.table(name).collect()), key=repr) for name in tables]
        assert before in (None, now) and all(now)
        before = now
    sizes = spark.table(table).groupBy("bucket_minute", "shard").count().collect()
    shards = {r.bucket_minute: r.shards for r in spark.table(f"{table}_shards").collect()}
    for minute, shard, n in sizes:
        assert n == 50 or (n < 50 and shard == shards[minute] - 1)
    largest = max(shards, key=shards.get)
    assert shards[largest] > 2
    text = largest.strftime("%Y-%m-%d %H:%M:%S")
    read = [r.saved_at for i in range(shards[largest]) for r in write_jobs.read_shard(spark, table, text, i).collect()]
    assert read == sorted(read, reverse=True) and len(read) == spark.table(table).where(F.col("bucket_minute") == F.lit(text)).count()


def test_a_save_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    rows = spark.range(50, numPartitions=2).select(
        F.lit("m").alias("minute"), F.col("id").cast("string").alias("interaction_time"),
        F.udf(counted, "string").asNondeterministic()(F.lit("v")).alias("value"))
    options = {"path": fresh_folder(spark, "counted")}
    save_difference(rows, "parquet", options)
    save_difference(rows, "parquet", options)
    assert seen.value == 100
    assert read_external(spark, "parquet", options).count() == 50
