"""Landed-tuple jobs and per-row stages against DuckDB reference queries, plus law checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bucketeer.plans import tuple_jobs
from bucketeer.sources.tables import emitted_tuples
from tests.compare import assert_same, duck

CASES = [
    ("exclaim", "EXCLAIM_SQL"),
    ("restamp", "RESTAMP_SQL"),
    ("default_missing_time", "DEFAULT_MISSING_TIME_SQL"),
    ("union_streams", "UNION_STREAMS_SQL"),
    ("fan_out", "FAN_OUT_SQL"),
    ("tuple_redelivery_dedup", "TUPLE_REDELIVERY_DEDUP_SQL"),
    ("seq_gap_detection", "SEQ_GAP_DETECTION_SQL"),
    ("task_stall_detection", "TASK_STALL_DETECTION_SQL"),
    ("emit_burst_sessions", "EMIT_BURST_SESSIONS_SQL"),
    ("emit_rate_per_task", "EMIT_RATE_PER_TASK_SQL"),
    ("sliding_emit_rate", "SLIDING_EMIT_RATE_SQL"),
    ("payload_length_profile", "PAYLOAD_LENGTH_PROFILE_SQL"),
    ("payload_variant_frequency", "PAYLOAD_VARIANT_FREQUENCY_SQL"),
    ("event_arrival_lag", "EVENT_ARRIVAL_LAG_SQL"),
    ("time_bucket", "TIME_BUCKET_SQL"),
    ("landing_health", "LANDING_HEALTH_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(tuple_jobs, job)(spark, tables_dir), duck(tables_dir), getattr(tuple_jobs, sql))


def test_write_error_isolation_status(spark, odd_dir):
    status = tuple_jobs.write_error_isolation_status(emitted_tuples(spark, odd_dir))
    assert_same(status.select("tuple_id", "status", "reason"), duck(odd_dir), tuple_jobs.WRITE_ERROR_ISOLATION_SQL)


def test_rebalance_is_even_and_complete(spark, odd_dir):
    out = tuple_jobs.shuffle_rebalance(spark, odd_dir, 7)
    sizes = [r["n"] for r in out.groupBy("task_slot").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    original = emitted_tuples(spark, odd_dir)
    assert out.drop("task_slot").exceptAll(original).count() == 0
    assert original.exceptAll(out.drop("task_slot")).count() == 0


@pytest.mark.parametrize("job,share", [("letter_source", 0.25), ("sentence_source", 0.20)])
def test_stand_in_sources_are_uniform_and_repeatable(spark, small_dir, job, share):
    a = getattr(tuple_jobs, job)(spark, small_dir, seed=7)
    counts = {r["word"]: r["n"] for r in a.groupBy("word").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    assert len(counts) == round(1 / share)
    for c in counts.values():
        assert abs(c / n - share) <= max(0.01, 2 / math.sqrt(n))
    again = getattr(tuple_jobs, job)(spark, small_dir, seed=7).repartition(3)
    assert a.exceptAll(again).count() == 0
    other = getattr(tuple_jobs, job)(spark, small_dir, seed=8)
    assert a.join(other, "tuple_id").filter(a.word != other.word).count() > 0
    assert a.select("tuple_id").distinct().count() == n


def test_sample_is_repeatable_and_sized(spark, small_dir):
    s1 = tuple_jobs.sampled_tuple_audit(spark, small_dir, 0.01, 5)
    n = emitted_tuples(spark, small_dir).select("tuple_id").distinct().count()
    k = s1.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert s1.select("tuple_id").distinct().count() == k
    assert s1.exceptAll(tuple_jobs.sampled_tuple_audit(spark, small_dir, 0.01, 5).coalesce(1)).count() == 0


def test_distinct_payloads_within_error(spark, odd_dir):
    got = {(r["source"], r["day"]): r["distinct_words"]
           for r in tuple_jobs.distinct_payloads_approx(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        "SELECT source, CAST(emitted_at AS DATE) d, count(DISTINCT word) FROM emitted_tuples "
        "WHERE emitted_at IS NOT NULL AND word IS NOT NULL GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    for source, day, n in exact:
        est = got[(source, day)]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_time_uuid_keys_are_unique_and_decode(spark, odd_dir):
    import uuid as uuidlib

    keys = tuple_jobs.time_uuid(spark, odd_dir)
    rows = keys.join(emitted_tuples(spark, odd_dir).dropDuplicates(["tuple_id"]), "tuple_id") \
        .select("interaction_time", F.unix_micros("emitted_at").alias("us")).collect()
    assert len({r["interaction_time"] for r in rows}) == len(rows)
    for r in rows[:500]:
        u = uuidlib.UUID(r["interaction_time"])
        assert u.version == 1 and u.variant == uuidlib.RFC_4122
        assert u.time == r["us"] * 10 + 0x01B21DD213814000
