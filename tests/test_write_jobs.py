"""Write jobs: contents against reference queries, reruns, layout and set-up errors."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bucketeer.functions.timeuuid import uuid_instant
from bucketeer.plans import log_jobs, store_jobs, tuple_jobs, write_jobs
from bucketeer.session import fresh_folder
from bucketeer.sources.tables import emitted_tuples, saver_writes
from bucketeer.store import tables as store
from tests.compare import assert_same, duck

CASES = [
    ("full_pipeline", write_jobs, "FULL_PIPELINE_SQL"),
    ("table_bootstrap", write_jobs, "TABLE_BOOTSTRAP_SQL"),
    ("table_sink", write_jobs, "TABLE_SINK_SQL"),
    ("legacy_store_import", write_jobs, "LEGACY_STORE_IMPORT_SQL"),
    ("store_day_compaction", write_jobs, "STORE_DAY_COMPACTION_SQL"),
    ("tuple_landing_ingest", write_jobs, "TUPLE_LANDING_INGEST_SQL"),
    ("keyed_upsert", store_jobs, "KEYED_UPSERT_SQL"),
    ("clustered_newest_first", store_jobs, "BUCKET_RANK_SQL"),
    ("worker_log_ingest", log_jobs, "WORKER_LOG_EVENTS_SQL"),
    ("write_error_isolation", tuple_jobs, "WRITE_ERROR_ISOLATION_SQL"),
]


@pytest.mark.parametrize("job,sql_module,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, odd_dir, job, sql_module, sql):
    assert_same(getattr(write_jobs, job)(spark, odd_dir), duck(odd_dir), getattr(sql_module, sql))


def test_pipeline_rerun_adds_nothing_and_keys_are_unique(spark, odd_dir):
    table, location = "bucketeer_store.rerun_check", fresh_folder(spark, "rerun")
    tuples = emitted_tuples(spark, odd_dir)
    write_jobs.run_standard_graph(tuples, table, location, "h")
    first = spark.table(table).count()
    write_jobs.run_standard_graph(tuples, table, location, "h")
    stored = spark.table(table)
    assert stored.count() == first
    assert stored.select("interaction_time").distinct().count() == first
    assert stored.filter(F.col("processtime") > F.col("minute")).count() >= 0
    laws = stored.withColumn("pt", F.to_timestamp(F.substring("processtime", 5, 100), "MMM dd HH:mm:ss 'UTC' yyyy")) \
        .withColumn("mt", F.to_timestamp(F.substring("minute", 5, 100), "MMM dd HH:mm:ss 'UTC' yyyy"))
    assert laws.filter(F.col("pt") > F.col("mt")).count() == 0


def test_bootstrap_raises_on_other_schema(spark):
    location = fresh_folder(spark, "clash")
    store.bootstrap_table(spark, "bucketeer_store.clash", store.STORE_COLUMNS, location)
    store.bootstrap_table(spark, "bucketeer_store.clash", store.STORE_COLUMNS, location)
    with pytest.raises(ValueError):
        store.bootstrap_table(spark, "bucketeer_store.clash", store.PIPELINE_COLUMNS, location)


def test_layout_files_are_newest_first_within_buckets(spark, small_dir):
    target = fresh_folder(spark, "layout")
    rows = write_jobs.with_save_date(saver_writes(spark, small_dir)).withColumn("saved_at", uuid_instant(F.col("interaction_time")))
    store.newest_first(rows).write.partitionBy("save_date").parquet(target)
    files = glob.glob(os.path.join(target, "save_date=*", "*.parquet"))
    assert files
    for f in files:
        stored = pq.read_table(f, columns=["minute", "saved_at"]).to_pylist()
        for before, after in zip(stored, stored[1:]):
            assert before["minute"] < after["minute"] or (
                before["minute"] == after["minute"] and before["saved_at"] >= after["saved_at"]), f


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    writes = saver_writes(spark, odd_dir)
    valid = writes.filter(F.col("interaction_time").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-1"))
    rows = write_jobs.with_save_date(valid)
    a, b = rows.randomSplit([0.5, 0.5], seed=3)
    table = "bucketeer_store.upsert_check"
    store.bootstrap_table(spark, table, store.STORE_COLUMNS, fresh_folder(spark, "upsert"))
    store.upsert_days(b, table)
    store.upsert_days(a, table)
    store.upsert_days(a, table)
    expected = write_jobs.keyed_upsert(spark, odd_dir).join(valid.select("minute", "interaction_time").distinct(),
                                                            ["minute", "interaction_time"]).drop("writes")
    got = spark.table(table).drop("save_date")
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_generated_run_draws_are_uniform(spark, small_dir):
    out = write_jobs.generated_topology_run(spark, small_dir, seed=11)
    assert out.select("interaction_time").distinct().count() == out.count()
    per = out.groupBy("route").agg(F.count("*").alias("n")).collect()
    for r in per:
        shares = out.filter(F.col("route") == r["route"]).groupBy("value").count().collect()
        expected = 0.25 if r["route"] in (1, 2) else 0.20
        for s in shares:
            assert abs(s["count"] / r["n"] - expected) <= max(0.01, 2 / math.sqrt(r["n"]))


def test_range_read_prunes_days(spark, odd_dir):
    table, location = "bucketeer_store.range_check", fresh_folder(spark, "range")
    write_jobs.run_store_import(saver_writes(spark, odd_dir), table, location, fresh_folder(spark, "q"))
    plan = write_jobs.read_time_range(spark, table, "2026-03-04 13:00:00", "2026-03-04 14:00:00") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(save_date" in plan and "2026-03-04" in plan


def test_import_rerun_leaves_same_table(spark, odd_dir):
    table, location = "bucketeer_store.import_rerun", fresh_folder(spark, "import_rerun")
    writes = saver_writes(spark, odd_dir)
    write_jobs.run_store_import(writes, table, location, fresh_folder(spark, "q1"))
    first = spark.table(table).collect()
    write_jobs.run_store_import(writes, table, location, fresh_folder(spark, "q2"))
    assert sorted(first, key=repr) == sorted(spark.table(table).collect(), key=repr)


def test_filters_and_column_pruning_reach_the_scan(spark, odd_dir):
    letters = tuple_jobs.letter_source(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,word)]" in letters
    counts = store_jobs.bucket_row_counts(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    read_schema = counts[counts.index("ReadSchema"):].split("\n")[0]
    assert "value" not in read_schema and "processtime" not in read_schema


def test_upserts_give_the_same_rows_when_split_repeated_or_reordered(spark, odd_dir):
    writes = saver_writes(spark, odd_dir)
    first, second = (writes.filter(F.pmod(F.xxhash64("value", "writetime"), F.lit(2)) == part) for part in (0, 1))
    table, location = write_jobs.fresh_table(spark, "upserts_test")
    for batch_id, batch in ((2, second), (1, first), (2, second)):
        write_jobs.run_keyed_upsert(batch, table, location, batch_id)
    stored, expected = write_jobs.read_upserts(spark, table), write_jobs.keyed_upsert(spark, odd_dir)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_upserts_leave_other_days_untouched(spark, small_dir):
    def files() -> set:
        spark.catalog.refreshTable(table)
        return {tuple(r) for r in spark.table(table).select("save_date", F.input_file_name()).distinct().collect()}

    writes = saver_writes(spark, small_dir)
    table, location = write_jobs.fresh_table(spark, "upserts_test")
    write_jobs.run_keyed_upsert(writes, table, location, 0)
    before = files()
    day = min(d for d, _ in before if d is not None)
    one_day = write_jobs.with_save_date(writes).filter(F.col("save_date") == day).drop("save_date")
    write_jobs.run_keyed_upsert(one_day, table, location, 1)
    assert {d for d, _ in before ^ files()} == {day}


def test_appending_to_a_missing_table_is_an_error(spark, tiny_dir):
    with pytest.raises(ValueError, match="does not exist"):
        store.append_rows(saver_writes(spark, tiny_dir), "bucketeer_store.no_such_table")


def test_rows_go_to_an_external_store_through_connector_options(spark, tmp_path):
    target = str(tmp_path / "external")
    store.append_rows(spark.range(3), None, "json", options={"path": target})
    assert spark.read.json(target).count() == 3


def test_a_batch_id_belongs_to_its_rows(spark, tiny_dir):
    writes = saver_writes(spark, tiny_dir)
    table, location = write_jobs.fresh_table(spark, "claims_test")
    write_jobs.run_keyed_upsert(writes, table, location, 7)
    write_jobs.run_keyed_upsert(writes.repartition(3), table, location, 7)
    with pytest.raises(ValueError, match="batch 7 was applied with other rows"):
        write_jobs.run_keyed_upsert(writes.limit(5), table, location, 7)


def test_reruns_reject_nothing_twice(spark, odd_dir):
    # keys made up for the test: one without a time, one followed by a line end
    writes = saver_writes(spark, odd_dir).limit(3).withColumn("interaction_time", F.lit("no key")).unionByName(
        saver_writes(spark, odd_dir).limit(1).withColumn("interaction_time", F.concat("interaction_time", F.lit("\n"))))
    table, location = write_jobs.fresh_table(spark, "rejects_test")
    quarantine, rejects = fresh_folder(spark, "quarantine"), fresh_folder(spark, "rejects")
    for _ in range(2):
        write_jobs.run_store_import(writes, table, location, quarantine)
        status = write_jobs.run_write_error_isolation(emitted_tuples(spark, odd_dir), rejects, "t")
    assert spark.read.parquet(quarantine).count() == writes.distinct().count() and spark.table(table).isEmpty()
    stored = spark.read.parquet(rejects)
    rejected = status.filter("status = 'rejected'").withColumn("target", F.lit("t"))
    assert stored.count() == rejected.count() > 0 and stored.exceptAll(rejected).isEmpty()


def test_live_clock_stores_each_row_once_whatever_the_day(spark, odd_dir):
    table, location = write_jobs.fresh_table(spark, "live_test")
    tuples = emitted_tuples(spark, odd_dir)
    write_jobs.run_standard_graph(tuples, table, location, "h")  # stored under the days of March 2026
    before = spark.table(table).count()
    write_jobs.run_standard_graph(tuples, table, location, "h", clock="live")
    assert spark.table(table).count() == before > 0
