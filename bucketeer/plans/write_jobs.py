"""Jobs that write the store or other tables and read back what they wrote.

The ``run_*`` functions take explicit targets and are what a scheduled job
calls; the ``(spark, tables folder)`` functions write to fresh tables under
the shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.functions.timeuuid import is_v1_uuid, uuid_instant
from bucketeer.operators import log_reports, routing, stages, tuple_reports
from bucketeer.operators.common import range_partitioned
from bucketeer.operators.keyed import STORE_KEY, last_write_wins
from bucketeer.operators.ordered import scan_sorted
from bucketeer.operators.store_reports import bucket_rank
from bucketeer.plans.sql_parts import LWW_CTE, saved_at_sql
from bucketeer.session import fresh_folder, use_utc
from bucketeer.sources.tables import EMITTED_TUPLES, emitted_tuples, saver_writes, worker_log
from bucketeer.store import tables as store
from bucketeer.store.external import read_external, save_difference, stored_aside

STORE_DATABASE = "bucketeer_store"


def fresh_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new table name in the store database and a fresh folder for it."""
    return f"{STORE_DATABASE}.{name}_{uuid.uuid4().hex[:8]}", fresh_folder(spark, name)


# ---- the standard graph in batch -------------------------------------------------------------

def run_standard_graph(tuples: DataFrame, table: str, location: str, host: str, clock: str = "logical") -> None:
    """Tag and save landed tuples through the standard graph into ``table``.

    Copies of a tuple count once, the table is created if missing, and only
    rows whose ``(seq, route)`` is not stored yet are appended, so a rerun of
    the same input adds nothing.
    """
    spark = tuples.sparkSession
    use_utc(spark)
    store.bootstrap_table(spark, table, store.PIPELINE_COLUMNS, location)
    rows = routing.standard_graph(tuple_reports.distinct_tuples(tuples), host, clock)
    store.insert_new_keys(rows, table, key=["seq", "route"], fixed_days=clock == "logical")


def full_pipeline(spark: SparkSession, tables_dir: str, host: str = "worker-0/127.0.0.1") -> DataFrame:
    """The standard graph over landed tuples, stored as two tagged, keyed rows per tuple."""
    table, location = fresh_table(spark, "stored_rows")
    run_standard_graph(emitted_tuples(spark, tables_dir), table, location, host)
    return spark.table(table)


def run_generated_topology(tuples: DataFrame, table: str, location: str, host: str, seed: int = 42) -> None:
    """The classic letter-and-sentence demo on stand-in sources: drawn payloads through the standard graph."""
    distinct = tuple_reports.distinct_tuples(tuples.filter(F.col("source").isin("word", "sentence")))
    letters = stages.letter_source(distinct, seed).select("tuple_id", F.col("word").alias("letter"))
    sentences = stages.sentence_source(distinct, seed).select("tuple_id", F.col("word").alias("sentence"))
    drawn = (distinct.join(letters, "tuple_id", "left").join(sentences, "tuple_id", "left")
             .withColumn("word", F.coalesce("letter", "sentence")).drop("letter", "sentence"))
    spark = tuples.sparkSession
    store.bootstrap_table(spark, table, store.PIPELINE_COLUMNS, location)
    store.insert_new_keys(routing.standard_graph(drawn, host), table, key=["seq", "route"])


def generated_topology_run(spark: SparkSession, tables_dir: str, seed: int = 42,
                           host: str = "worker-0/127.0.0.1") -> DataFrame:
    """Stand-in letter and sentence sources run through the standard graph and stored."""
    table, location = fresh_table(spark, "generated_rows")
    run_generated_topology(emitted_tuples(spark, tables_dir), table, location, host, seed)
    return spark.table(table)


# ---- store tables ---------------------------------------------------------------------------

def with_save_date(writes: DataFrame) -> DataFrame:
    """Write-log rows with the UTC day of their key instant."""
    return writes.withColumn("save_date", store.save_date_of_key())


def table_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the store table, append the write log, create it again, and read it back."""
    table, location = fresh_table(spark, "store")
    store.bootstrap_table(spark, table, store.STORE_COLUMNS, location)
    store.append_rows(with_save_date(saver_writes(spark, tables_dir)), table)
    store.bootstrap_table(spark, table, store.STORE_COLUMNS, location)
    return spark.table(table)


def table_sink(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append the write log twice to a folder partitioned by save day and read it back."""
    target = fresh_folder(spark, "sink")
    rows = with_save_date(saver_writes(spark, tables_dir))
    store.append_rows(rows, target, fmt)
    store.append_rows(rows.select(*reversed(rows.columns)), target, fmt)
    return spark.read.format(fmt).load(target).select(*rows.columns)


UPSERT_COLUMNS = store.STORE_COLUMNS[:-1] + [("writes", "BIGINT"), ("save_date", "DATE"), ("batch_id", "BIGINT")]


def run_keyed_upsert(writes: DataFrame, table: str, location: str, batch_id: int) -> None:
    """Upsert one batch of the write log into ``table``.

    The batch is reduced to its newest row per key and overwrites only its own
    ``(save_date, batch_id)`` partitions, so applying it again changes nothing
    and other days keep their files. ``read_upserts`` merges the batches. The first
    writer of a batch id claims it for its rows; other rows under that id are an error.
    """
    store.claim_batch(writes, f"{location}_batches", batch_id)
    store.bootstrap_table(writes.sparkSession, table, UPSERT_COLUMNS, location, ["save_date", "batch_id"])
    rows = last_write_wins(with_save_date(writes), key=[*STORE_KEY, "save_date"])
    store.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), table)


def read_upserts(spark: SparkSession, table: str) -> DataFrame:
    """One row per key over all batches, with the number of writes it had."""
    return last_write_wins(spark.table(table)).select(
        "minute", "interaction_time", "processtime", "value", "saverid", "host", "writetime", "writes")


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log upserted into a keyed table and read back: one row per key, last write wins per column."""
    table, location = fresh_table(spark, "upserts")
    run_keyed_upsert(saver_writes(spark, tables_dir), table, location, batch_id=0)
    return read_upserts(spark, table)


def run_store_import(writes: DataFrame, table: str, location: str, quarantine: str) -> None:
    """Import an exported write log into the day-partitioned store under last-write-wins.

    Keys that are not version-1 UUIDs go to ``quarantine`` with a reason, once each. The
    merge is per touched day, so rerunning the import leaves the same tables.
    """
    spark = writes.sparkSession
    store.bootstrap_table(spark, table, store.STORE_COLUMNS_WITH_INSTANT, location)
    valid = is_v1_uuid(F.col("interaction_time"))
    rejected = writes.filter(~valid).withColumn("reason", F.lit(NO_TIME)).distinct()
    save_difference(rejected, "parquet", {"path": quarantine}, key=rejected.columns)
    rows = (writes.filter(valid).withColumn("saved_at", uuid_instant(F.col("interaction_time")))
            .withColumn("save_date", F.to_date("saved_at")))
    store.upsert_days(rows, table)


def legacy_store_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old store's write log imported as one row per key, with save times from the keys."""
    table, location = fresh_table(spark, "imported")
    run_store_import(saver_writes(spark, tables_dir), table, location, fresh_folder(spark, "quarantine"))
    return spark.table(table)


def store_day_compaction(spark: SparkSession, tables_dir: str, day: str = "2026-03-04") -> DataFrame:
    """The raw write log stored as is, then one day compacted to one row per key; that day read back."""
    table, location = fresh_table(spark, "raw_store")
    store.bootstrap_table(spark, table, store.STORE_COLUMNS, location)
    store.append_rows(with_save_date(saver_writes(spark, tables_dir)), table)
    store.compact_day(spark, table, day)
    return spark.table(table).filter(F.col("save_date") == F.lit(day).cast("date"))


def clustered_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log laid out newest first within buckets, read back with each row's bucket rank."""
    target = fresh_folder(spark, "clustered")
    rows = with_save_date(saver_writes(spark, tables_dir))
    store.newest_first(rows).write.partitionBy("save_date").parquet(target)
    return bucket_rank(spark.read.parquet(target))


def read_bucket(spark: SparkSession, table: str, minute: str, day: str | None = None) -> DataFrame:
    """One bucket's rows, newest first; the day prunes partitions when the caller knows it."""
    rows = spark.table(table).filter(F.col("minute") == minute)
    if day is not None:
        rows = rows.filter(F.col("save_date") == F.lit(day).cast("date"))
    with_instant = rows if "saved_at" in rows.columns else rows.withColumn(
        "saved_at", uuid_instant(F.col("interaction_time")))
    return with_instant.orderBy(F.desc_nulls_last("saved_at"), F.desc("interaction_time"))


def read_time_range(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Stored rows saved in ``[start, end)`` from a day-partitioned store, touching only overlapping days."""
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    rows = spark.table(table).filter((F.col("save_date") >= F.to_date(lo)) & (F.col("save_date") <= F.to_date(hi)))
    with_instant = rows if "saved_at" in rows.columns else rows.withColumn(
        "saved_at", uuid_instant(F.col("interaction_time")))
    return with_instant.filter((F.col("saved_at") >= lo) & (F.col("saved_at") < hi))


def external_store_save(spark: SparkSession, tables_dir: str, connector: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """The store's current rows saved twice through a connector, which holds each once, and read back.

    Without options the target is a new folder.
    """
    options = options or {"path": fresh_folder(spark, "external")}
    rows = stored_aside(last_write_wins(saver_writes(spark, tables_dir)).select(*EXTERNAL_COLUMNS), "current_rows")
    save_difference(rows, connector, options)
    save_difference(rows, connector, options)
    return read_external(spark, connector, options).select(*EXTERNAL_COLUMNS)


EXTERNAL_COLUMNS = ["minute", "processtime", "interaction_time", "value", "saverid", "host"]


# ---- the store in true minutes ---------------------------------------------------------------

SHARDED_COLUMNS = [
    ("bucket_minute", "TIMESTAMP"), ("shard", "INT"), ("saved_at", "TIMESTAMP"), ("minute", "STRING"),
    ("interaction_time", "STRING"), ("processtime", "STRING"), ("value", "STRING"), ("saverid", "STRING"),
    ("host", "STRING"), ("writetime", "BIGINT"), ("save_date", "DATE"),
]
SHARD_COUNT_COLUMNS = [("bucket_minute", "TIMESTAMP"), ("shards", "INT"), ("save_date", "DATE")]
QUARANTINE_COLUMNS = [*store.STORE_COLUMNS[:-1], ("reason", "STRING")]
#: Why a row can't be stored by the time in its key.
NO_TIME = "not_a_version1_key"


def run_store_rebucketing(writes: DataFrame, table: str, location: str, rows_per_shard: int = 1000) -> None:
    """Move the store from one-second buckets in mixed zones to UTC minutes, in shards of bounded size.

    ``table`` gets one row per valid key, ``<table>_shards`` each minute's number of
    shards and ``<table>_quarantine`` the rows whose keys carry no time. Shards are
    numbered from the newest rows on, so a minute's shards in order give its rows
    newest first. Days are replaced as a whole, so a rerun leaves the same tables.
    """
    spark = writes.sparkSession
    counts, quarantine = f"{table}_shards", f"{table}_quarantine"
    store.bootstrap_table(spark, table, SHARDED_COLUMNS, location)
    store.bootstrap_table(spark, counts, SHARD_COUNT_COLUMNS, f"{location}_shards")
    store.bootstrap_table(spark, quarantine, QUARANTINE_COLUMNS, f"{location}_quarantine", ["reason"])

    rows = last_write_wins(writes, count_col=None)
    timed = rows.filter(is_v1_uuid(F.col("interaction_time"))).withColumn("saved_at", uuid_instant(F.col("interaction_time")))
    newest = [("saved_at", True), ("interaction_time", True), ("minute", True)]
    placed = scan_sorted(timed.withColumn("bucket_minute", F.date_trunc("minute", "saved_at")), ["bucket_minute"], newest,
                         position="place")
    sharded = placed.withColumn("shard", F.floor((F.col("place") - 1) / rows_per_shard).cast("int")).withColumn(
        "save_date", F.to_date("saved_at"))
    days = store.touched_days(sharded)
    order = [F.col("save_date"), F.col("bucket_minute"), F.col("shard"), *[F.col(name).desc() for name, _ in newest]]
    store.swap_partitions(range_partitioned(sharded, *order).sortWithinPartitions(*order), table, days)
    shards = spark.table(table).filter(F.col("save_date").isin(days)).groupBy("save_date", "bucket_minute").agg(
        (F.max("shard") + 1).alias("shards"))
    store.swap_partitions(shards, counts, days)
    untimed = rows.filter(~is_v1_uuid(F.col("interaction_time"))).withColumn("reason", F.lit(NO_TIME))
    store.swap_partitions(untimed, quarantine, store.touched_days(untimed, "reason"), "reason")


def read_shard(spark: SparkSession, table: str, bucket_minute: str, shard: int) -> DataFrame:
    """One shard of a minute, newest first; ``<table>_shards`` says how many there are."""
    at = F.to_timestamp(F.lit(bucket_minute))
    rows = spark.table(table).filter((F.col("save_date") == F.to_date(at)) & (F.col("bucket_minute") == at) & (F.col("shard") == shard))
    return rows.orderBy(F.desc("saved_at"), F.desc("interaction_time"), F.desc("minute"))


def store_rebucketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store moved to UTC minutes in shards of at most 1,000 rows, newest first."""
    table, location = fresh_table(spark, "sharded")
    run_store_rebucketing(saver_writes(spark, tables_dir), table, location)
    return spark.table(table).drop("save_date")


# ---- rejects and landing tables -------------------------------------------------------------

def run_write_error_isolation(tuples: DataFrame, rejects: str, target: str) -> DataFrame:
    """Split tuples into accepted and rejected; rejected rows go to ``rejects`` once, with reason and target."""
    status = (tuple_reports.distinct_tuples(tuples).withColumn("reason", tuple_reports.validation_reason())
              .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")))
    rejected = status.filter(F.col("status") == "rejected").withColumn("target", F.lit(target))
    save_difference(rejected, "parquet", {"path": rejects}, key=rejected.columns)
    return status


def write_error_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tuple accepted or rejected with a reason; rejects are written aside."""
    status = run_write_error_isolation(emitted_tuples(spark, tables_dir), fresh_folder(spark, "rejects"),
                                       f"{STORE_DATABASE}.stored_rows")
    return status.select("tuple_id", "status", "reason")


LANDED_COLUMNS = [(f.name, {"LongType": "BIGINT", "StringType": "STRING", "IntegerType": "INT",
                            "TimestampType": "TIMESTAMP"}[type(f.dataType).__name__]) for f in EMITTED_TUPLES.fields]


def run_tuple_landing_ingest(tuples: DataFrame, accepted_table: str, accepted_location: str,
                             quarantine_table: str, quarantine_location: str) -> None:
    """Validate landed tuples, drop copies, quarantine bad ones, write the rest by emit day; reruns add nothing."""
    spark = tuples.sparkSession
    store.bootstrap_table(spark, accepted_table, LANDED_COLUMNS + [("emit_date", "DATE")], accepted_location,
                          ["emit_date"])
    store.bootstrap_table(spark, quarantine_table, LANDED_COLUMNS + [("reason", "STRING")], quarantine_location,
                          ["reason"])
    checked = tuple_reports.distinct_tuples(tuples).withColumn("reason", tuple_reports.validation_reason())
    accepted = checked.filter(F.col("reason").isNull()).drop("reason").withColumn("emit_date",
                                                                               F.to_date("emitted_at"))
    store.insert_new_keys(accepted, accepted_table, key=["tuple_id"], day_col="emit_date")
    store.insert_new_keys(checked.filter(F.col("reason").isNotNull()), quarantine_table, key=["tuple_id"],
                          day_col="reason")


def tuple_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted distinct tuples with their emit day, as written to the landing table."""
    accepted, a_loc = fresh_table(spark, "landed")
    quarantine, q_loc = fresh_table(spark, "landed_quarantine")
    run_tuple_landing_ingest(emitted_tuples(spark, tables_dir), accepted, a_loc, quarantine, q_loc)
    return spark.table(accepted)


def run_worker_log_ingest(log: DataFrame, table: str, location: str) -> None:
    """Typed, deduplicated log events written by log day; reruns add nothing."""
    spark = log.sparkSession
    events = log_reports.typed_events(log)
    columns = [("log_id", "BIGINT"), ("logged_at", "TIMESTAMP"), ("host", "STRING"), ("component", "STRING"),
               ("task", "INT"), ("level", "STRING"), ("kind", "STRING"), ("error_class", "STRING"),
               ("first_line", "STRING"), ("log_date", "DATE")]
    store.bootstrap_table(spark, table, columns, location, ["log_date"])
    store.insert_new_keys(events, table, key=["log_id"], day_col="log_date")


def worker_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker log lines as a deduplicated, typed event table partitioned by day."""
    table, location = fresh_table(spark, "log_events")
    run_worker_log_ingest(worker_log(spark, tables_dir), table, location)
    return spark.table(table).select("log_id", "logged_at", "log_date", "host", "component", "task", "level",
                                     "kind", "error_class", "first_line")


# ---- reference queries -----------------------------------------------------------------------



_SAVED_AT = saved_at_sql("interaction_time")

FULL_PIPELINE_SQL = """
WITH d AS (SELECT * FROM emitted_tuples QUALIFY row_number() OVER (PARTITION BY tuple_id) = 1),
r AS (SELECT tuple_id AS seq, word, coalesce(emitted_at, received_at) AS entered, unnest([0, 3]) AS route
      FROM d WHERE source = 'sentence'
      UNION ALL
      SELECT tuple_id, word, coalesce(emitted_at, received_at), unnest([1, 2]) FROM d WHERE source = 'word'),
t AS (SELECT *, CASE WHEN route = 1 THEN 2 ELSE 1 END AS depth FROM r),
s AS (SELECT *, entered + to_seconds(depth) AS stage_at, entered + to_seconds(depth + 1) AS saved_at FROM t),
k AS (SELECT *, epoch_us(saved_at) * 10 + 122192928000000000 AS ticks FROM s)
SELECT seq, route::INT AS route, strftime(saved_at, '%a %b %d %H:%M:%S UTC %Y') AS minute,
       strftime(stage_at, '%a %b %d %H:%M:%S UTC %Y') AS processtime,
       printf('%08x-%04x-%04x-%04x-%012x', ticks & 4294967295, (ticks >> 32) & 65535, ((ticks >> 48) & 4095) | 4096,
              route | 32768, seq | 1099511627776) AS interaction_time,
       coalesce(word, 'null') || CASE route WHEN 0 THEN '!! exclaim1' WHEN 1 THEN '!! exclaim2!! exclaim3'
                                            WHEN 2 THEN '!! exclaim2' ELSE '!! exclaim1' END AS value,
       CASE route WHEN 0 THEN 'Saver' WHEN 1 THEN 'Saver2' ELSE 'Saver3' END AS saverid,
       'worker-0/127.0.0.1' AS host, saved_at, CAST(saved_at AS DATE) AS save_date
FROM k
"""

TABLE_BOOTSTRAP_SQL = f"SELECT *, CAST({_SAVED_AT} AS DATE) AS save_date FROM saver_writes"

EXTERNAL_STORE_SAVE_SQL = LWW_CTE + "SELECT minute, processtime, interaction_time, value, saverid, host FROM lww"

STORE_REBUCKETING_SQL = LWW_CTE + f"""
, timed AS (SELECT *, {_SAVED_AT} AS saved_at FROM lww WHERE {_SAVED_AT} IS NOT NULL)
SELECT date_trunc('minute', saved_at) AS bucket_minute,
       ((row_number() OVER (PARTITION BY date_trunc('minute', saved_at)
                            ORDER BY saved_at DESC, interaction_time DESC, minute DESC) - 1) // 1000)::INT AS shard,
       saved_at, minute, interaction_time, processtime, value, saverid, host, writetime
FROM timed
"""

TABLE_SINK_SQL = f"""
SELECT *, CAST({_SAVED_AT} AS DATE) AS save_date FROM saver_writes
UNION ALL
SELECT *, CAST({_SAVED_AT} AS DATE) AS save_date FROM saver_writes
"""

LEGACY_STORE_IMPORT_SQL = LWW_CTE + f"""
SELECT minute, processtime, interaction_time, value, saverid, host, writetime, {_SAVED_AT} AS saved_at,
       CAST({_SAVED_AT} AS DATE) AS save_date
FROM lww WHERE {_SAVED_AT} IS NOT NULL
"""

STORE_DAY_COMPACTION_SQL = LWW_CTE + f"""
SELECT minute, processtime, interaction_time, value, saverid, host, writetime, CAST({_SAVED_AT} AS DATE) AS save_date
FROM lww WHERE CAST({_SAVED_AT} AS DATE) = DATE '2026-03-04'
"""

TUPLE_LANDING_INGEST_SQL = """
WITH d AS (SELECT * FROM emitted_tuples QUALIFY row_number() OVER (PARTITION BY tuple_id) = 1)
SELECT *, CAST(emitted_at AS DATE) AS emit_date FROM d
WHERE source IN ('word', 'sentence') AND emitted_at IS NOT NULL
"""
