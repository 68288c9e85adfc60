"""Streaming jobs: drained results against batch results and reference queries; replays and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bucketeer.session import fresh_folder
from bucketeer.sources.tables import emitted_tuples, read_stream, saver_writes
from bucketeer.streaming import queries


def _landing(spark, tables_dir: str, parts: int) -> str:
    """Split the landed tuples, in landing order, into several files of a new landing folder."""
    folder = fresh_folder(spark, "landing")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(tables_dir, "emitted_tuples.parquet")).sort_by("received_at")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def divided_dir(spark, odd_dir):
    """The odd tables, each as a folder of three files."""
    tables_dir = fresh_folder(spark, "divided")
    for name in ("saver_writes", "emitted_tuples", "worker_log", "tuple_trace"):
        folder = os.path.join(tables_dir, f"{name}.parquet")
        os.makedirs(folder)
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return tables_dir


def test_tuple_dedup_across_batches(spark, odd_dir):
    landing = _landing(spark, odd_dir, 5)
    target, checkpoint = fresh_folder(spark, "dd"), fresh_folder(spark, "dd_cp")
    queries.start_tuple_dedup(read_stream(spark, landing, "emitted_tuples", max_files_per_trigger=1), target,
                              checkpoint).awaitTermination()
    out = spark.read.parquet(target)
    distinct = emitted_tuples(spark, odd_dir).select("tuple_id").distinct().count()
    assert out.count() == distinct
    assert out.select("tuple_id").distinct().count() == distinct


def test_paced_bounded_runs_resume(spark, tiny_dir):
    positioned = fresh_folder(spark, "pos")
    queries.write_positions(emitted_tuples(spark, tiny_dir), positioned, block_rows=150)
    target, checkpoint = fresh_folder(spark, "paced"), fresh_folder(spark, "paced_cp")
    for _ in range(2):
        queries.start_paced_replay(spark, positioned, target, checkpoint, block_rows=150).awaitTermination()
    values = sorted(r["value"] for r in spark.read.parquet(target).collect())
    assert values == list(range(200))
    fresh = fresh_folder(spark, "paced2")
    queries.start_paced_replay(spark, positioned, fresh, fresh_folder(spark, "paced_cp2"), block_rows=150).awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(fresh).collect()) == list(range(100))


def test_live_replay_keeps_its_pace(spark, tiny_dir):
    import time

    positioned, target = fresh_folder(spark, "live_pos"), fresh_folder(spark, "live_paced")
    queries.write_positions(emitted_tuples(spark, tiny_dir), positioned)
    began = time.time()
    q = queries.start_paced_replay(spark, positioned, target, fresh_folder(spark, "live_paced_cp"), mode="live", rows_per_second=20)
    try:
        while time.time() < began + 60 and (q.lastProgress is None or q.lastProgress["batchId"] < 3):
            time.sleep(0.2)
    finally:
        q.stop()
    values = sorted(r["value"] for r in spark.read.parquet(target).collect())
    assert values == list(range(len(values)))
    assert 0 < len(values) <= 20 * (time.time() - began + 1)


def _split_table(spark, tables_dir: str, name: str, order: str, parts: int, direction: str = "ascending") -> str:
    """Split one table, in ``order``, into several files of a new landing folder."""
    folder = fresh_folder(spark, f"landing_{name}")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by([(order, direction)])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder
