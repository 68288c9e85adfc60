"""Reports over landed source tuples (``emitted_tuples``).

Redelivered copies repeat the whole row, so ``dropDuplicates(["tuple_id"])``
collapses them with map-side partial aggregation before the shuffle. Orderings
within a source task (gaps, stalls, sessions) use the range-partitioned scan,
since a busy task can hold a large share of all tuples.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketeer.functions.draws import seeded_unit
from bucketeer.functions.timetext import bucket_text, parse_date_text, parse_iso_utc
from bucketeer.functions.timeuuid import time_uuid
from bucketeer.operators.ordered import scan_sorted
from bucketeer.session import ship_package

TASK = ["run_id", "source", "task"]
ROUTED_SOURCES = ("word", "sentence")


def distinct_tuples(tuples: DataFrame) -> DataFrame:
    """One row per tuple id (copies of a tuple are identical rows).

    A keyed aggregation with map-side partial aggregation, so even a tuple
    redelivered a huge number of times is collapsed before the shuffle.
    """
    cols = [c for c in tuples.columns if c != "tuple_id"]
    return tuples.groupBy("tuple_id").agg(*[F.first(c).alias(c) for c in cols]).select(*tuples.columns)


def redelivery_counts(tuples: DataFrame) -> DataFrame:
    """One row per tuple with the number of copies that landed."""
    cols = [c for c in tuples.columns if c != "tuple_id"]
    return tuples.groupBy("tuple_id").agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def seq_gaps(tuples: DataFrame) -> DataFrame:
    """Runs of sequence numbers missing within each source task (-1 precedes the first seen)."""
    seqs = tuples.select(*TASK, "seq").distinct()
    scanned = scan_sorted(seqs, TASK, [("seq", False)], previous=["seq"])
    after = F.coalesce(F.col("prev_seq"), F.lit(-1))
    return (scanned.filter(F.col("seq") - after > 1)
            .select(*TASK, after.alias("after_seq"), F.col("seq").alias("before_seq"),
                    (F.col("seq") - after - 1).alias("missing")))


def task_stalls(tuples: DataFrame, threshold_seconds: float = 5.0) -> DataFrame:
    """Pauses longer than the threshold between consecutive tuples of a source task."""
    rows = distinct_tuples(tuples).filter(F.col("emitted_at").isNotNull()).select(*TASK, "seq", "tuple_id",
                                                                                   "emitted_at")
    scanned = scan_sorted(rows, TASK, [("seq", False), ("tuple_id", False)], previous=["emitted_at"])
    gap = (F.unix_micros("emitted_at") - F.unix_micros("prev_emitted_at")) / F.lit(1_000_000.0)
    return (scanned.withColumn("gap_seconds", gap).filter(F.col("gap_seconds") > threshold_seconds)
            .select(*TASK, "seq", F.col("prev_emitted_at").alias("stall_start"), "gap_seconds"))


def burst_sessions(tuples: DataFrame, gap_seconds: float = 30.0) -> DataFrame:
    """Activity sessions per source task, split where the silence exceeds ``gap_seconds``.

    A session starts at the first tuple and wherever the gap to the previous
    tuple is larger than the threshold. The start rows carry their position in
    the task, so a session's size is the distance to the next start and its
    end is the tuple just before it; no group is ever gathered in one task.
    """
    rows = distinct_tuples(tuples).filter(F.col("emitted_at").isNotNull()).select(*TASK, "tuple_id", "emitted_at")
    scanned = scan_sorted(rows, TASK, [("emitted_at", False), ("tuple_id", False)],
                          position="pos", previous=["emitted_at"])
    gap = (F.unix_micros("emitted_at") - F.unix_micros("prev_emitted_at")) / F.lit(1_000_000.0)
    starts = scanned.filter(F.col("prev_emitted_at").isNull() | (gap > gap_seconds)).select(
        *TASK, "pos", F.col("emitted_at").alias("session_start"), F.col("prev_emitted_at").alias("end_before"))
    # Scanning the starts newest first hands each start the following start's position and the
    # tuple just before it, which ends this session.
    with_next = scan_sorted(starts, TASK, [("pos", True)], previous=["pos", "end_before"],
                            previous_prefix="following_")
    task_totals = rows.groupBy(*TASK).agg(F.count(F.lit(1)).alias("task_rows"), F.max("emitted_at").alias("task_last"))
    joined = with_next.join(task_totals, [with_next[c].eqNullSafe(task_totals[c]) for c in TASK]).select(
        *[with_next[c] for c in TASK], "pos", "session_start", "following_pos", "following_end_before",
        "task_rows", "task_last")
    return joined.select(
        *TASK, "session_start",
        F.coalesce(F.col("following_end_before"), F.col("task_last")).alias("session_end"),
        F.when(F.col("following_pos").isNull(), F.col("task_rows") - F.col("pos") + 1)
        .otherwise(F.col("following_pos") - F.col("pos")).cast("long").alias("tuples"),
    )


def emit_rates(tuples: DataFrame) -> DataFrame:
    """Tuples, first and last emit and the average emit rate of each source task."""
    rows = distinct_tuples(tuples)
    span = F.unix_micros(F.max("emitted_at")) - F.unix_micros(F.min("emitted_at"))
    out = rows.groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("tuples"),
        F.count("emitted_at").alias("timed"),
        F.min("emitted_at").alias("first_emit"),
        F.max("emitted_at").alias("last_emit"),
        (span / F.lit(1_000_000.0)).alias("span_seconds"),
    )
    rate = F.when(F.col("span_seconds") > 0, (F.col("timed") - 1) / F.col("span_seconds"))
    return out.select(*TASK, "tuples", "first_emit", "last_emit", rate.alias("rate_per_second"))


def sliding_rate(tuples: DataFrame, length: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Distinct tuples per source in sliding event-time windows."""
    rows = distinct_tuples(tuples).filter(F.col("emitted_at").isNotNull())
    w = F.window("emitted_at", length, slide)
    return (rows.groupBy("source", w.alias("w")).agg(F.count(F.lit(1)).alias("tuples"))
            .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tuples"))


def payload_profile(tuples: DataFrame, long_chars: int = 10_000) -> DataFrame:
    """Payload counts, emptiness, lengths in code points and spacing per source."""
    rows = distinct_tuples(tuples)
    n = F.char_length("word")
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.count_if(F.col("word").isNull()).alias("null_words"),
        F.count_if(F.col("word") == "").alias("empty_words"),
        F.max(n).cast("long").alias("max_chars"),
        F.avg(n).alias("avg_chars"),
        F.count_if(n > long_chars).alias("long_words"),
        F.count_if(F.col("word").rlike(r"^\s|\s$")).alias("spaced_words"),
    )


@F.pandas_udf(T.StringType())
def nfc(words: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark has no built-in normaliser."""
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w))


def fold_payload(word):
    """Case, surrounding and repeated white space folded away, after NFC."""
    return F.lower(F.regexp_replace(F.regexp_replace(word, r"^\s+|\s+$", ""), r"\s+", " "))


def payload_variants(tuples: DataFrame) -> DataFrame:
    """Tuples per folded payload and how many raw spellings fold to it.

    Counting happens per raw spelling first, so the Unicode normaliser (the
    one Python step) sees each distinct word once, not every tuple.
    """
    ship_package(tuples.sparkSession)
    spellings = (distinct_tuples(tuples).filter(F.col("word").isNotNull())
                 .groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")))
    ascii_only = F.col("word").rlike(r"^[\x00-\x7F]*$")
    plain = spellings.filter(ascii_only).withColumn("norm_payload", fold_payload(F.col("word")))
    other = spellings.filter(~ascii_only).withColumn("norm_payload", fold_payload(nfc(F.col("word"))))
    return (plain.unionByName(other).groupBy("source", "norm_payload")
            .agg(F.sum("n").cast("long").alias("tuples"), F.count(F.lit(1)).alias("variants")))


def sample_tuples(tuples: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct tuple with probability ``fraction``, by a seeded hash of its id.

    The filter runs before deduplication, so only the sample is shuffled.
    """
    return distinct_tuples(tuples.filter(seeded_unit(seed, F.col("tuple_id")) < F.lit(fraction)))


def distinct_payloads(tuples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct words per source and UTC day (HyperLogLog++)."""
    rows = tuples.filter(F.col("emitted_at").isNotNull() & F.col("word").isNotNull())
    return rows.groupBy("source", F.to_date("emitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tuples"), F.approx_count_distinct("word", rsd).alias("distinct_words"))


def arrival_lag(tuples: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Landing lag per source and emit hour: tuples, late tuples, largest and mean lag."""
    rows = distinct_tuples(tuples).filter(F.col("emitted_at").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    return rows.withColumn("lag", lag).groupBy("source", F.date_trunc("hour", "emitted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("tuples"), F.count_if(F.col("lag") > late_seconds).alias("late"),
        F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"))


def date_parse(tuples: DataFrame) -> DataFrame:
    """The source clock text parsed (store text or ISO form) and its skew from the emit second."""
    text_at = parse_date_text(F.col("date"))
    iso_at = parse_iso_utc(F.col("date"))
    rows = distinct_tuples(tuples).select("tuple_id", "emitted_at", text_at.alias("text_at"), iso_at.alias("iso_at"))
    date_at = F.coalesce("text_at", "iso_at")
    return rows.select(
        "tuple_id", date_at.alias("date_at"),
        (F.unix_seconds(date_at) - F.unix_seconds(F.date_trunc("second", "emitted_at"))).alias("skew_seconds"),
        F.when(F.col("text_at").isNotNull(), "text").when(F.col("iso_at").isNotNull(), "iso").alias("date_format"),
    )


def time_buckets(tuples: DataFrame) -> DataFrame:
    """Each tuple's one-second bucket text in UTC and New York time."""
    return distinct_tuples(tuples).select("tuple_id", bucket_text(F.col("emitted_at"), "UTC").alias("bucket_utc"),
                                          bucket_text(F.col("emitted_at"), "America/New_York").alias("bucket_new_york"))


def tuple_keys(tuples: DataFrame, routes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """A version-1 key per tuple and route embedding the emit instant."""
    rows = distinct_tuples(tuples).filter(F.col("emitted_at").isNotNull())
    return (rows.select("tuple_id", "emitted_at", F.explode(F.array(*[F.lit(r) for r in routes])).alias("route"))
            .select("tuple_id", "route", time_uuid(F.col("emitted_at"), F.col("route"), F.col("tuple_id"))
                    .alias("interaction_time")))


def validation_reason(source_col: str = "source", time_col: str = "emitted_at"):
    """Why a landed tuple cannot be routed: unknown source first, then a missing emit time."""
    return (F.when(~F.coalesce(F.col(source_col).isin(*ROUTED_SOURCES), F.lit(False)), "unknown_source")
            .when(F.col(time_col).isNull(), "missing_emitted_at"))


def landing_health(tuples: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per run and source: distinct tuples, redelivered copies, tuples lost before landing, late and untimed tuples."""
    rows = tuples.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_tuples(tuples)
    lag = (F.unix_micros("received_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    per_run = distinct.groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.count_if(lag > late_seconds).alias("late"),
        F.count_if(F.col("emitted_at").isNull()).alias("untimed"))
    lost = seq_gaps(tuples).groupBy("run_id", "source").agg(F.sum("missing").cast("long").alias("lost"))
    key = ["run_id", "source"]
    joined = per_run.join(rows, [per_run[k].eqNullSafe(rows[k]) for k in key]).select(
        *[per_run[k] for k in key], "tuples", "rows", "late", "untimed")
    joined = joined.join(lost, [joined[k].eqNullSafe(lost[k]) for k in key], "left").select(
        *[joined[k] for k in key], "tuples", (F.col("rows") - F.col("tuples")).alias("copies"),
        F.coalesce(F.col("lost"), F.lit(0)).cast("long").alias("lost"), "late", "untimed")
    return joined
