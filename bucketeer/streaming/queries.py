"""Structured Streaming versions of the ingest and monitoring jobs.

Every query checkpoints its source offsets (and state, where it keeps any)
and writes through a sink that is safe to replay:

* the ingest writes each micro-batch into its own ``batch_id`` partitions
  with dynamic overwrite, so a replayed micro-batch replaces itself;
* the upsert query merges each batch into the touched days under
  last-write-wins, which is idempotent;
* running aggregates are written as versioned rows (one ``batch_id=<n>``
  folder per batch, rewritten if the batch is replayed) and read back newest
  version per key;
* deduplication keeps every id in Spark's state store, without a watermark, so
  files may arrive in any order and no row is taken for late.

``bounded=True`` runs ``trigger(availableNow=True)``: process what has landed,
then stop. Otherwise the query keeps running on a processing-time trigger.

Each query owns its target folders or tables: a replayed micro-batch replaces
only the ``batch_id=<n>`` output its own earlier attempt wrote, so give every
query a dedicated target together with its checkpoint.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bucketeer.functions.draws import seeded_choice
from bucketeer.functions.timetext import bucket_text
from bucketeer.functions.timeuuid import is_v1_uuid, uuid_instant
from bucketeer.operators.common import range_partitioned, top_k_per_group
from bucketeer.operators.keyed import last_write_wins
from bucketeer.operators.ordered import scan_sorted
from bucketeer.operators.stages import LETTERS, SENTENCES
from bucketeer.operators.tuple_reports import nfc
from bucketeer.session import ship_package
from bucketeer.store import tables as store


def _trigger(writer, bounded: bool, interval: str = "1 second"):
    return writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)


def _versioned_write(folder: str):
    """A foreachBatch sink writing each batch's rows under its batch id, replacing a replayed batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, folder: str, key: list[str]) -> DataFrame:
    """The newest version of every key in a versioned folder."""
    rows = spark.read.parquet(folder)
    values = [c for c in rows.columns if c not in (*key, "batch_id")]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*key, *[F.col("v")[c].alias(c) for c in values])


def dedup_tuples(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies by tuple id.

    The state store keeps every id, without a watermark, so files may arrive in
    any order and no tuple is taken for late.
    """
    return stream.dropDuplicates(["tuple_id"])


INGEST_COLUMNS = [c for c in store.PIPELINE_COLUMNS[:-1]] + [("save_date", "DATE"), ("batch_id", "BIGINT")]


def start_tuple_dedup(stream: DataFrame, target: str, checkpoint: str, bounded: bool = True) -> StreamingQuery:
    """Drop redelivered copies from a tuple stream into a Parquet folder (exactly once)."""
    writer = (dedup_tuples(stream).writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, bounded).start()


def lane(late_seconds: float = 600.0) -> Column:
    """``no_time``, ``late`` (landing delay over the limit) or ``on_time``."""
    delay = (F.unix_micros("received_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    return F.when(F.col("emitted_at").isNull(), "no_time").when(delay > late_seconds, "late").otherwise("on_time")


def start_late_split(stream: DataFrame, folders: dict[str, str], checkpoint: str, bounded: bool = True,
                     late_seconds: float = 600.0) -> StreamingQuery:
    """Route each distinct tuple to the on-time, late or untimed folder by its landing delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    routed = dedup_tuples(stream).withColumn("lane", lane(late_seconds)).withColumn("delay_seconds", delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # else the deduplication would run again for every lane
        for name, folder in folders.items():
            batch.filter(F.col("lane") == name).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        batch.unpersist()

    writer = routed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, bounded).start()


def start_bucket_counts(stream: DataFrame, rows_folder: str, keys_folder: str, checkpoint: str,
                        bounded: bool = True) -> list[StreamingQuery]:
    """Running rows and distinct keys per bucket text; updated counts are written after every batch."""
    rows = stream.groupBy("minute").agg(F.count(F.lit(1)).alias("row_count"))
    keys = stream.dropDuplicates(["minute", "interaction_time"]).groupBy("minute").agg(
        F.count(F.lit(1)).alias("keys"))
    out = []
    for frame, folder, sub in ((rows, rows_folder, "rows"), (keys, keys_folder, "keys")):
        writer = (frame.writeStream.outputMode("update").foreachBatch(_versioned_write(folder))
                  .option("checkpointLocation", f"{checkpoint}/{sub}"))
        out.append(_trigger(writer, bounded).start())
    return out


def start_upsert_store(stream: DataFrame, table: str, location: str, rejects: str, checkpoint: str,
                       bounded: bool = True) -> StreamingQuery:
    """Apply the store's write log to the keyed table; invalid keys go to ``rejects``."""
    spark = stream.sparkSession
    store.bootstrap_table(spark, table, store.STORE_COLUMNS, location)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = is_v1_uuid(F.col("interaction_time"))
        (batch.filter(~valid).withColumn("reason", F.lit("not_a_version1_key"))
         .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))
        rows = batch.filter(valid).withColumn("save_date", F.to_date(uuid_instant(F.col("interaction_time"))))
        store.upsert_days(rows, table)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, bounded).start()


def start_word_counts(stream: DataFrame, folder: str, checkpoint: str, bounded: bool = True) -> StreamingQuery:
    """How many sentence tuples of each hour contain each word; updated counts are written after every batch.

    Words are told apart without regard to case, spacing or Unicode form. Every tuple
    counts once, in the hour it was emitted in, however late it lands.
    """
    ship_package(stream.sparkSession)
    tuples = dedup_tuples(stream.filter((F.col("source") == "sentence") & F.col("word").isNotNull() & F.col("emitted_at").isNotNull())
                          .select("tuple_id", "word", "emitted_at"))
    words = tuples.select(F.date_trunc("hour", "emitted_at").alias("hour"),
                          F.explode(F.array_distinct(F.split(F.lower(nfc(F.col("word"))), r"\p{IsWhite_Space}+"))).alias("word"))
    counts = words.filter("word <> ''").groupBy("hour", "word").agg(F.count(F.lit(1)).alias("tuples"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_versioned_write(folder))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, bounded).start()


def trending_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour whose tuples rose most against the hour before, from counts per hour and word."""
    before = counts.select((F.col("hour") + F.make_interval(hours=F.lit(1))).alias("hour"), "word",
                           F.lit(0).cast("long").alias("tuples"), (-F.col("tuples")).alias("rise"))
    both = counts.withColumn("rise", F.col("tuples")).unionByName(before).groupBy("hour", "word").agg(
        F.sum("tuples").alias("tuples"), F.sum("rise").alias("rise"))
    order = [F.desc("rise"), F.desc("tuples"), F.asc("word")]
    return top_k_per_group(both.filter("rise > 0"), ["hour"], order, k, "word_rank", F.col("word")).select(
        "hour", "word_rank", "word", "tuples", "rise")


def overdue_rows(reported: DataFrame, seconds: float = 30) -> DataFrame:
    """The reported rows that weren't stored within ``seconds`` of their tuple's emission."""
    delay = (F.col("stored") - F.col("emitted")) / 1e6
    late = reported.filter(F.col("stored").isNull() | (F.col("stored") - F.col("emitted") > int(seconds * 1_000_000)))
    return late.select("seq", "route", "saverid", F.timestamp_micros("emitted").alias("emitted_at"),
                       F.timestamp_micros("stored").alias("stored_at"), delay.alias("delay_seconds"))


def start_event_windows(stream: DataFrame, target: str, checkpoint: str, bounded: bool = True,
                        width: str = "1 minute", delay: str = "10 minutes") -> StreamingQuery:
    """Tuples per source in event-time windows, each emitted once, when the watermark passes its end."""
    timed = (stream.filter(F.col("emitted_at").isNotNull()).withWatermark("emitted_at", delay)
             .dropDuplicates(["tuple_id", "emitted_at"]))
    counts = timed.groupBy("source", F.window("emitted_at", width).alias("w")).agg(F.count(F.lit(1)).alias("tuples"))
    shaped = counts.select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "tuples")
    writer = (shaped.writeStream.outputMode("append").format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, bounded).start()


def position_tuples(tuples: DataFrame) -> DataFrame:
    """Every landed row (copies included) numbered from 0 in landing order, then tuple id."""
    rows = tuples.select("tuple_id", "received_at")
    numbered = scan_sorted(rows, [], [("received_at", False), ("tuple_id", False)], position="pos")
    return numbered.select((F.col("pos") - 1).alias("value"), "tuple_id", F.col("received_at").alias("timestamp"))


POSITIONED_SCHEMA = "value BIGINT, tuple_id BIGINT, timestamp TIMESTAMP, block BIGINT"
#: Positions in one folder of a written replay; a batch reads only the folder it falls in.
BLOCK_ROWS = 1_000_000


def write_positions(tuples: DataFrame, folder: str, block_rows: int = BLOCK_ROWS) -> None:
    """Write landed rows with their replay positions, in order and divided into blocks."""
    rows = position_tuples(tuples).withColumn("block", F.floor(F.col("value") / block_rows))
    range_partitioned(rows, F.col("value")).sortWithinPartitions("value").write.partitionBy("block").parquet(folder)


def start_paced_replay(spark: SparkSession, positioned_folder: str, target: str, checkpoint: str,
                       rows_per_batch: int = 100, tasks: int = 10, mode: str = "bounded",
                       rows_per_second: int = 100, total_rows: int | None = None,
                       block_rows: int = BLOCK_ROWS) -> StreamingQuery:
    """Replay the rows of ``write_positions`` as a stream at a capped pace.

    ``bounded`` processes the next ``rows_per_batch`` rows and stops (later
    runs on the checkpoint continue); ``drain`` keeps taking batches of that
    size until stopped; ``live`` emits at most ``rows_per_second`` rows a
    second over ``tasks`` partitions. Each output row keeps its replay
    position ``value`` and ``run = value div rows_per_batch + 1``. With
    ``total_rows`` given, batches past the last position write nothing.
    """
    if mode == "live":
        ticks = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
                 .option("numPartitions", tasks).load())
    else:
        ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
                 .option("numPartitions", tasks).load())

    positioned = spark.read.schema(POSITIONED_SCHEMA).parquet(positioned_folder)  # lists the files once, for all batches

    def write(batch: DataFrame, batch_id: int) -> None:
        if mode == "live":
            bounds = batch.agg(F.min("value"), F.max("value")).first()
            if bounds is None or bounds[0] is None:
                return
            lo, hi = bounds[0], bounds[1]
        else:
            # the pacing source numbers rows consecutively: batch k holds k * rows_per_batch onwards
            lo, hi = batch_id * rows_per_batch, (batch_id + 1) * rows_per_batch - 1
        if total_rows is not None and lo >= total_rows:
            return
        rows = positioned.filter(F.col("value").between(lo, hi) & F.col("block").between(lo // block_rows, hi // block_rows)).drop("block")
        out = rows.withColumn("run", (F.col("value") / rows_per_batch).cast("int") + 1)
        # each batch owns one folder; a replayed batch rewrites only that folder
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = ticks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if mode == "bounded":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime="0 seconds").start()


def stand_in_stream(spark: SparkSession, source: str, vocabulary: list[str], seed: int, tasks: int = 10,
                    pause_ms: int = 100, source_index: int = 0, sources: int = 2) -> DataFrame:
    """A live stand-in source: each of ``tasks`` tasks emits one seeded draw every ``pause_ms``.

    Tuple ids interleave the sources (id = rate value * sources + source_index)
    so tuples of different sources never share an id.
    """
    rate = (spark.readStream.format("rate").option("rowsPerSecond", max(1, tasks * 1000 // pause_ms))
            .option("numPartitions", tasks).load())
    tuple_id = F.col("value") * F.lit(sources) + F.lit(source_index)
    return rate.select(
        tuple_id.alias("tuple_id"), F.lit(source).alias("source"),
        seeded_choice(seed, vocabulary, F.lit(source), tuple_id).alias("word"),
        bucket_text(F.col("timestamp"), "UTC").alias("date"),
        F.col("timestamp").alias("emitted_at"), F.col("timestamp").alias("received_at"))


VERSIONED_STORE_COLUMNS = store.STORE_COLUMNS[:-1] + [("save_date", "DATE"), ("batch_id", "BIGINT")]


def start_upsert_log(stream: DataFrame, table: str, location: str, rejects: str, checkpoint: str,
                     bounded: bool = True) -> StreamingQuery:
    """Keyed upserts as an append-only, versioned store: work per micro-batch stays proportional to the batch.

    Each micro-batch reduces its own rows to one per key (last write wins)
    and writes them into its own ``(save_date, batch_id)`` partitions,
    replacing them on a replay. ``read_keyed`` merges the versions at read
    time and ``compact_versions`` folds a day's versions into one; because
    the merge is idempotent, readers get the same rows before, during and
    after a compaction.
    """
    spark = stream.sparkSession
    store.bootstrap_table(spark, table, VERSIONED_STORE_COLUMNS, location, ["save_date", "batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = is_v1_uuid(F.col("interaction_time"))
        (batch.filter(~valid).withColumn("reason", F.lit("not_a_version1_key"))
         .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))
        rows = (last_write_wins(batch.filter(valid), count_col=None)
                .withColumn("save_date", F.to_date(uuid_instant(F.col("interaction_time"))))
                .withColumn("batch_id", F.lit(batch_id).cast("long")))
        store.replace_partitions(rows, table)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, bounded).start()


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The versioned store read as one row per key under last-write-wins."""
    rows = spark.table(table)
    merged = last_write_wins(rows, key=["minute", "interaction_time", "save_date"], count_col=None)
    return merged.select(*[name for name, _ in store.STORE_COLUMNS])


def compact_versions(spark: SparkSession, table: str, day: str, compacted_id: int = -1) -> None:
    """Fold one day's versions into a single version, then drop the folded ones.

    The folded rows are written first, under ``compacted_id``; only then are
    the older partitions of that day dropped, so a reader never misses a row.
    """
    day_rows = spark.table(table).filter(F.col("save_date") == F.lit(day).cast("date"))
    old_ids = [r[0] for r in day_rows.select("batch_id").distinct().collect() if r[0] != compacted_id]
    merged = (last_write_wins(day_rows, key=["minute", "interaction_time", "save_date"], count_col=None)
              .withColumn("batch_id", F.lit(compacted_id).cast("long")))
    folder = f"{store.table_location(spark, table)}/_versions/{day}-{uuid_suffix()}"
    columns = spark.table(table).columns
    store.newest_first(merged).select(*columns).drop("save_date", "batch_id").write.parquet(folder)
    spec = f"save_date='{day}', batch_id={compacted_id}"
    quoted = ".".join(f"`{p}`" for p in table.split("."))
    spark.sql(f"ALTER TABLE {quoted} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {quoted} PARTITION ({spec}) SET LOCATION '{folder}'")
    for old in old_ids:
        spark.sql(f"ALTER TABLE {quoted} DROP IF EXISTS PARTITION (save_date='{day}', batch_id={old})")
    spark.catalog.refreshTable(table)


def uuid_suffix() -> str:
    """A short random name part for new version folders."""
    return uuid.uuid4().hex[:12]
