"""Reports over the store's write log (``saver_writes``).

Most reports first reduce the log to the rows the store holds (one per key,
last write wins) and then aggregate; every aggregation is hash-partitioned
with map-side partial aggregation, so a hot one-second bucket is pre-counted
inside each map task. Orderings within a bucket use the range-partitioned
scan or the two-round top-k, never one task per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketeer.functions.tags import strip_tags, tag_list
from bucketeer.functions.timetext import bucket_text, parse_date_text, zone_name_at
from bucketeer.functions.timeuuid import (is_hex_uuid, ticks_to_instant, uuid_clock_seq, uuid_instant,
                                          uuid_node, uuid_ticks, uuid_variant, uuid_version)
from bucketeer.operators.common import scalar, top_k_per_group
from bucketeer.operators.keyed import last_write_wins
from bucketeer.operators.ordered import scan_sorted
from bucketeer.session import checkpoint_root, ship_package

# Tag chains each saver of the standard graph may store.
STANDARD_SAVER_CHAINS = {
    "Saver": [["exclaim1"]],
    "Saver2": [["exclaim2", "exclaim3"]],
    "Saver3": [["exclaim1"], ["exclaim2"]],
}


def with_saved_at(df: DataFrame) -> DataFrame:
    """Add the instant embedded in the key (null for keys that are not version 1)."""
    return df.withColumn("saved_at", uuid_instant(F.col("interaction_time")))


def bucket_row_counts(writes: DataFrame) -> DataFrame:
    """Keys and distinct host texts per one-second bucket text and saver."""
    return (last_write_wins(writes).groupBy("minute", "saverid")
            .agg(F.count(F.lit(1)).alias("keys"), F.count_distinct("host").alias("hosts")))


def per_minute_throughput(writes: DataFrame) -> DataFrame:
    """Keys per saver and true UTC clock minute, with the busiest second's keys."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    per_second = keyed.groupBy("saverid", F.date_trunc("minute", "saved_at").alias("minute_start"),
                               F.date_trunc("second", "saved_at").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    return per_second.groupBy("saverid", "minute_start").agg(
        F.sum("n").cast("long").alias("keys"), F.max("n").cast("long").alias("busiest_second_keys"))


def throughput_spikes(writes: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Minutes whose keys exceed the saver's mean by more than ``sigmas`` population deviations."""
    minutes = per_minute_throughput(writes)
    stats = minutes.groupBy("saverid").agg(F.avg("keys").alias("mean"), F.stddev_pop("keys").alias("stddev"))
    return (minutes.join(stats, "saverid")
            .filter(F.col("keys") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
            .select("saverid", "minute_start", "keys", "mean", "stddev"))


def hot_buckets(writes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Buckets holding at least ``min_share`` of all distinct keys.

    Keys are (bucket, key text) pairs, so the total is the sum of the
    per-bucket counts: the per-bucket aggregate is materialised once in the
    checkpoint folder and both the total and the report read it.
    """
    checkpoint_root(writes.sparkSession)
    per_bucket = writes.groupBy("minute").agg(
        F.count_distinct("interaction_time").alias("keys"), F.count_distinct("saverid").alias("savers")
    ).checkpoint(eager=True)
    total = scalar(per_bucket.agg(F.sum("keys")))
    if not total:
        return per_bucket.select("minute", "keys", F.lit(None).cast("double").alias("share"), "savers").limit(0)
    return (per_bucket.filter(F.col("keys") >= F.lit(min_share * total))
            .select("minute", F.col("keys").cast("long"), (F.col("keys") / F.lit(float(total))).alias("share"),
                    F.col("savers").cast("long")))


def newest_rows_per_bucket(writes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` newest keys of every bucket text, by embedded instant then key text."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    top = top_k_per_group(keyed, ["minute"], [F.desc("saved_at"), F.desc("interaction_time")], k,
                          "position", F.col("interaction_time"))
    return top.select("minute", F.col("position").cast("int"), "interaction_time", "saved_at", "value", "saverid")


def bucket_rank(writes: DataFrame) -> DataFrame:
    """Every write with its newest-first rank inside its bucket text (ties share a rank)."""
    rows = with_saved_at(writes.select("minute", "interaction_time", "writetime"))
    ranked = scan_sorted(rows, ["minute"], [("saved_at", True), ("interaction_time", True)], rank="bucket_rank")
    return ranked.select("minute", "interaction_time", "writetime", "saved_at", "bucket_rank")


def number_newest_first(rows: DataFrame) -> DataFrame:
    """Stored rows numbered 1.. from the newest, by instant, then key text, then bucket text."""
    ranked = scan_sorted(rows, [], [("saved_at", True), ("interaction_time", True), ("minute", True)],
                         position="position")
    return ranked.select("position", "minute", "processtime", "interaction_time", "value", "saverid", "host",
                         "saved_at")


def saver_balance(writes: DataFrame) -> DataFrame:
    """Per UTC day: keys per saver and how far the shared saver is from the other two together."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    s = F.col("saverid")
    out = keyed.groupBy(F.to_date("saved_at").alias("day")).agg(
        F.count_if(s == "Saver").alias("saver_rows"),
        F.count_if(s == "Saver2").alias("saver2_rows"),
        F.count_if(s == "Saver3").alias("saver3_rows"),
        F.count_if(~s.isin("Saver", "Saver2", "Saver3") | s.isNull()).alias("other_rows"),
    )
    return out.withColumn("imbalance", F.col("saver3_rows") - F.col("saver_rows") - F.col("saver2_rows"))


def store_day_manifest(writes: DataFrame) -> DataFrame:
    """Per save day: keys, buckets, saved range, host texts and raw writes."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    return keyed.groupBy(F.to_date("saved_at").alias("save_date")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_distinct("minute").alias("buckets"),
        F.min("saved_at").alias("first_saved"),
        F.max("saved_at").alias("last_saved"),
        F.count_distinct("host").alias("hosts"),
        F.sum("writes").cast("long").alias("raw_rows"),
    )


def host_activity(writes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Keys per writing host text, joined to the registry, with writes after retirement."""
    registry = hosts.groupBy("host").agg(F.first("rack").alias("rack"), F.first("time_zone").alias("time_zone"),
                                         F.first("retired_at").alias("retired_at"))
    keyed = with_saved_at(last_write_wins(writes))
    joined = keyed.join(registry.withColumn("listed", F.lit(True)), "host", "left")
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("keys"),
        F.min("saved_at").alias("first_saved"),
        F.max("saved_at").alias("last_saved"),
        F.coalesce(F.max("listed"), F.lit(False)).alias("listed"),
        F.first("rack", ignorenulls=True).alias("rack"),
        F.first("time_zone", ignorenulls=True).alias("time_zone"),
        F.count_if(F.col("saved_at") >= F.col("retired_at")).alias("after_retired"),
    )


def late_writes(writes: DataFrame, late_micros: int = 60_000_000) -> DataFrame:
    """Distinct writes per UTC day and saver received more than a minute after their key time."""
    rows = with_saved_at(writes.distinct()).filter(F.col("saved_at").isNotNull())
    delay = F.col("writetime") - F.unix_micros("saved_at")
    return rows.groupBy(F.to_date("saved_at").alias("day"), "saverid").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(delay > F.lit(late_micros)).alias("late_writes"),
        (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def _latencies(writes: DataFrame) -> DataFrame:
    keyed = with_saved_at(last_write_wins(writes)).withColumn("processtime_at", parse_date_text(F.col("processtime")))
    keyed = keyed.filter(F.col("saved_at").isNotNull() & F.col("processtime_at").isNotNull())
    return keyed.withColumn(
        "latency", (F.unix_micros("saved_at") - F.unix_micros("processtime_at")) / F.lit(1_000_000.0))


def save_latency_by_hour(writes: DataFrame) -> DataFrame:
    """Keys, mean and largest latency, and negative latencies per saver and UTC hour."""
    return _latencies(writes).groupBy("saverid", F.date_trunc("hour", "saved_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("latency").alias("avg_latency"),
        F.max("latency").alias("max_latency"),
        F.count_if(F.col("latency") < 0).alias("negatives"),
    )


def save_latency_quantiles(writes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per saver and day; rank error at most 1/accuracy."""
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (_latencies(writes).groupBy("saverid", F.to_date("saved_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("saverid", "day", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def bucket_uuid_mismatch(writes: DataFrame) -> DataFrame:
    """Keys whose bucket text and key instant fall in different seconds."""
    keys = writes.select("minute", "interaction_time").distinct()
    rows = keys.select("minute", "interaction_time", parse_date_text(F.col("minute")).alias("minute_at"),
                       uuid_instant(F.col("interaction_time")).alias("saved_at"))
    diff = F.unix_seconds(F.date_trunc("second", "saved_at")) - F.unix_seconds("minute_at")
    return (rows.withColumn("diff_seconds", diff)
            .filter(F.col("diff_seconds").isNotNull() & (F.col("diff_seconds") != 0)))


def stored_time_parse(writes: DataFrame) -> DataFrame:
    """Bucket and stage-time texts parsed to instants, with the bucket re-rendered in UTC."""
    minute_at = parse_date_text(F.col("minute"))
    return writes.select("minute", "interaction_time", "writetime", minute_at.alias("minute_at"),
                         parse_date_text(F.col("processtime")).alias("processtime_at"),
                         bucket_text(minute_at, "UTC").alias("minute_utc"))


def time_uuid_decode(writes: DataFrame) -> DataFrame:
    """Version, variant, instant, clock sequence and node of every distinct key."""
    key = F.col("interaction_time")
    version = uuid_version(key)
    v1 = is_hex_uuid(key) & (version == 1)
    return writes.select("interaction_time").distinct().select(
        "interaction_time",
        version.alias("version"),
        uuid_variant(key).alias("variant"),
        F.when(v1, ticks_to_instant(uuid_ticks(key))).alias("uuid_time"),
        F.when(v1, uuid_clock_seq(key)).alias("clock_seq"),
        F.when(v1, uuid_node(key)).alias("node"),
    )


def tag_chain_parse(writes: DataFrame) -> DataFrame:
    """Every distinct stored value split into payload and trailing stage tags."""
    v = F.col("value")
    return writes.select("value").distinct().select("value", strip_tags(v).alias("payload"), tag_list(v).alias("tags"))


def route_conformance(writes: DataFrame, chains: dict[str, list[list[str]]] = STANDARD_SAVER_CHAINS) -> DataFrame:
    """Stored keys whose tag chain no route of their saver could produce."""
    keyed = last_write_wins(writes).withColumn("tags", tag_list(F.col("value")))
    allowed = F.lit(False)
    for saver, options in chains.items():
        for chain in options:
            allowed = allowed | ((F.col("saverid") == saver)
                                 & (F.col("tags") == F.array(*[F.lit(t) for t in chain])))
    problem = (F.when(F.col("value").isNull(), "null_value")
               .when(~F.coalesce(F.col("saverid").isin(*chains.keys()), F.lit(False)), "unknown_saver")
               .when(~allowed, "bad_tags"))
    return (keyed.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("minute", "interaction_time", "saverid", "tags", "problem"))


def top_payloads(writes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most stored payloads (tags removed) per UTC day and saver."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("value").isNotNull() & F.col("saved_at").isNotNull())
    counts = keyed.groupBy(F.to_date("saved_at").alias("day"), "saverid",
                           strip_tags(F.col("value")).alias("payload")).agg(F.count(F.lit(1)).alias("keys"))
    top = top_k_per_group(counts, ["day", "saverid"], [F.desc("keys"), F.asc("payload")], k, "payload_rank",
                          F.col("payload"))
    return top.select("day", "saverid", F.col("payload_rank").cast("int"), "payload", "keys")


def delivery_reconciliation(tuples: DataFrame, writes: DataFrame) -> DataFrame:
    """Per UTC hour: rows the standard graph should have stored against keys the store holds."""
    routed = (tuples.filter(F.col("source").isin("word", "sentence") & F.col("emitted_at").isNotNull())
              .groupBy(F.date_trunc("hour", "emitted_at").alias("hour"))
              .agg(F.count_distinct("tuple_id").alias("routed_tuples")))
    stored = (writes.select("minute", "interaction_time").distinct()
              .withColumn("saved_at", uuid_instant(F.col("interaction_time")))
              .filter(F.col("saved_at").isNotNull())
              .groupBy(F.date_trunc("hour", "saved_at").alias("hour")).agg(F.count(F.lit(1)).alias("stored_keys")))
    both = routed.join(stored, "hour", "full_outer")
    routed_n = F.coalesce(F.col("routed_tuples"), F.lit(0)).cast("long")
    stored_n = F.coalesce(F.col("stored_keys"), F.lit(0)).cast("long")
    return both.select("hour", routed_n.alias("routed_tuples"), (routed_n * 2).alias("expected_rows"),
                       stored_n.alias("stored_keys"), (routed_n * 2 - stored_n).alias("gap"))


def heavy_buckets(writes: DataFrame, counters: int = 2000, report_share: float = 0.0075) -> DataFrame:
    """Heaviest bucket texts from mergeable Misra-Gries summaries.

    Each task keeps at most ``counters`` counters while streaming its rows
    (memory independent of the data size); the summaries are summed per
    bucket. The estimate undercounts by at most N / (counters + 1), 0.05% of
    the rows with the default, and buckets estimated at ``report_share`` or
    more are reported: every bucket with 1% of the rows is, none under 0.5% is.
    """
    ship_package(writes.sparkSession)
    n = writes.count()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            for key, c in pdf["minute"].value_counts(dropna=False).items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k2: c2 - cut for k2, c2 in counts.items() if c2 > cut}
        if counts:
            yield pd.DataFrame({"minute": list(counts.keys()), "c": list(counts.values())})

    summary = writes.select("minute").mapInPandas(summarise, "minute string, c long")
    merged = summary.groupBy("minute").agg(F.sum("c").cast("long").alias("est_rows"))
    return merged.filter(F.col("est_rows") >= F.lit(report_share * n))


def hourly_keys(writes: DataFrame) -> DataFrame:
    """Stored keys per saver and UTC hour of the key instant."""
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    return keyed.groupBy("saverid", F.date_trunc("hour", "saved_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"))


def hourly_load_forecast(hourly: DataFrame, history_days: int | None = None) -> DataFrame:
    """Forecast each saver's rows per hour of the day after its history.

    The model is the saver's hour-of-day profile: the median of the rows in that hour
    over the days from its first to its last day with writes (hours without
    writes count as zero), optionally only the last ``history_days`` days,
    forecast for the calendar day after its last day. A median leaves out a one-off
    burst, such as a backlog flushed at once, which won't come again.
    """
    day = F.to_date("hour")
    spans = hourly.groupBy("saverid").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    if history_days:
        spans = spans.withColumn("first_day", F.greatest("first_day", F.date_sub("last_day", history_days - 1)))
    hours = spans.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    hours = hours.withColumn("hour", F.to_timestamp("day") + F.make_interval(hours=F.col("hour_of_day")))
    return (hours.join(hourly, ["saverid", "hour"], "left").groupBy("saverid", "last_day", "hour_of_day")
            .agg(F.median(F.coalesce("rows", F.lit(0))).alias("forecast_rows"), F.count(F.lit(1)).cast("int").alias("history_days"))
            .select("saverid",
                    (F.to_timestamp(F.date_add("last_day", 1)) + F.make_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
                    "forecast_rows", "history_days"))


def zone_split_buckets(writes: DataFrame) -> DataFrame:
    """Instants whose stored keys sit under two or more bucket texts (one second written in several zones).

    Such an instant is one second of saves that the store keeps as several
    partitions; readers of one bucket text miss the others.
    """
    keys = writes.select("minute", "interaction_time").distinct()
    parsed = keys.withColumn("minute_at", parse_date_text(F.col("minute"))).filter(F.col("minute_at").isNotNull())
    return (parsed.groupBy("minute_at")
            .agg(F.count_distinct("minute").alias("bucket_texts"), F.count(F.lit(1)).alias("keys"),
                 F.sort_array(F.collect_set(F.regexp_extract("minute", r" ([A-Za-z]+) \d{4}$", 1))).alias("zones"))
            .filter(F.col("bucket_texts") > 1))


def host_clock_skew(writes: DataFrame) -> DataFrame:
    """Per writing host and UTC hour: how far bucket texts sit from the key instants' seconds."""
    keyed = with_saved_at(last_write_wins(writes)).withColumn("minute_at", parse_date_text(F.col("minute")))
    keyed = keyed.filter(F.col("saved_at").isNotNull() & F.col("minute_at").isNotNull())
    skew = F.unix_seconds("minute_at") - F.unix_seconds(F.date_trunc("second", "saved_at"))
    return keyed.withColumn("skew", skew).groupBy("host", F.date_trunc("hour", "saved_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("skew") != 0).alias("skewed_keys"),
        F.min("skew").alias("min_skew_seconds"), F.max("skew").alias("max_skew_seconds"),
        F.avg("skew").alias("avg_skew_seconds"))


def retry_chains(writes: DataFrame) -> DataFrame:
    """Every distinct write of a key written more than once, in write order, with the gap to the previous write.

    One row per write rather than a collected list, so a key retried a huge
    number of times is numbered by the range-partitioned scan instead of
    being gathered in one task.
    """
    distinct_rows = writes.distinct()
    repeated = (distinct_rows.groupBy("minute", "interaction_time").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2).select("minute", "interaction_time"))
    chain = distinct_rows.join(repeated, ["minute", "interaction_time"], "left_semi")
    ordered = scan_sorted(chain, ["minute", "interaction_time"],
                          [("writetime", False), ("host", False), ("saverid", False), ("value", False),
                           ("processtime", False)],
                          position="attempt", previous=["writetime", "value"])
    return ordered.select(
        "minute", "interaction_time", "attempt", "writetime", "host", "saverid", "value", "processtime",
        (F.col("writetime") - F.col("prev_writetime")).alias("micros_since_previous"),
        ((F.col("attempt") > 1) & ~F.col("value").eqNullSafe(F.col("prev_value"))).alias("value_changed"))


def host_zone_audit(writes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per registered host: stored keys whose bucket text carries the zone its registered time zone gives."""
    registry = hosts.groupBy("host").agg(F.first("time_zone").alias("time_zone"))
    keyed = with_saved_at(last_write_wins(writes)).filter(F.col("saved_at").isNotNull())
    joined = keyed.join(registry, "host")
    written = F.regexp_extract(F.col("minute"), r" ([A-Za-z]+) \d{4}$", 1)
    zones = [row[0] for row in registry.select("time_zone").where("time_zone is not null").distinct().collect()]  # a few hundred exist
    expected = zone_name_at(F.col("saved_at"), F.col("time_zone"), zones)
    return joined.groupBy("host", "time_zone").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(written == expected).alias("matching"),
        F.count_if(~F.coalesce(written == expected, F.lit(False))).alias("mismatching"),
        F.sort_array(F.collect_set(written)).alias("zones_written"))
