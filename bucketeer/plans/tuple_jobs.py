"""Jobs over landed source tuples and the per-row stages, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.functions.tags import tagged
from bucketeer.operators import load_test, routing, stages, tuple_reports
from bucketeer.plans.sql_parts import parse_text_sql
from bucketeer.sources.tables import emitted_tuples

DATE_TEXT_UTC = "'%a %b %d %H:%M:%S UTC %Y'"


def exclaim(spark: SparkSession, tables_dir: str, stage: str = "exclaim1") -> DataFrame:
    """Every landed tuple's payload tagged by one stage."""
    return stages.exclaim(emitted_tuples(spark, tables_dir).select("tuple_id", "word"), stage)


EXCLAIM_SQL = "SELECT tuple_id, coalesce(word, 'null') || '!! exclaim1' AS word FROM emitted_tuples"


def restamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed tuple restamped by a stage whose clock reads the emit time plus one second."""
    tuples = emitted_tuples(spark, tables_dir).select("tuple_id", "word", "emitted_at")
    out = stages.restamp(tuples, F.col("emitted_at") + F.expr("INTERVAL 1 SECOND"))
    return out.select("tuple_id", "word", "date", "ts")


RESTAMP_SQL = f"""
SELECT tuple_id, word, strftime(emitted_at + INTERVAL 1 SECOND, {DATE_TEXT_UTC}) AS date,
       emitted_at + INTERVAL 1 SECOND AS ts FROM emitted_tuples
"""


def default_missing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed tuple's time text, with ``no time`` for a missing one."""
    tuples = emitted_tuples(spark, tables_dir)
    return tuples.select("tuple_id", stages.default_missing_time(F.col("date")).alias("processtime"))


DEFAULT_MISSING_TIME_SQL = "SELECT tuple_id, coalesce(date, 'no time') AS processtime FROM emitted_tuples"


def provenance(spark: SparkSession, tables_dir: str, saver: str = "Saver3", host: str | None = None) -> DataFrame:
    """Every landed tuple stamped with the saver name and the writing machine."""
    return stages.provenance(emitted_tuples(spark, tables_dir).select("tuple_id"), saver, host)


def saver_row(spark: SparkSession, tables_dir: str, saver: str = "Saver",
              host: str = "worker-0/127.0.0.1") -> DataFrame:
    """Landed tuples shaped into stored rows by one saver whose clock reads the emit time plus two seconds."""
    tuples = tuple_reports.distinct_tuples(emitted_tuples(spark, tables_dir)).filter(F.col("emitted_at").isNotNull())
    rows = stages.saver_row(tuples.select("tuple_id", "word", "date", "emitted_at"), saver,
                            F.col("emitted_at") + F.expr("INTERVAL 2 SECONDS"), F.lit(0), F.col("tuple_id"), host)
    return rows.select("tuple_id", "minute", "processtime", "interaction_time", "value", "saverid", "host",
                       "saved_at")


def union_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word branch tagged by exclaim2 merged with the sentence branch tagged by exclaim1."""
    tuples = emitted_tuples(spark, tables_dir).select("tuple_id", "source", "word")
    word_branch = tuples.filter(F.col("source") == "word").select(
        "tuple_id", F.lit("exclaim2").alias("branch"), tagged(F.col("word"), "exclaim2").alias("word"))
    sentence_branch = tuples.filter(F.col("source") == "sentence").select(
        "tuple_id", F.lit("exclaim1").alias("branch"), tagged(F.col("word"), "exclaim1").alias("word"))
    return routing.union_streams(word_branch, sentence_branch)


UNION_STREAMS_SQL = """
SELECT tuple_id, 'exclaim2' AS branch, coalesce(word, 'null') || '!! exclaim2' AS word FROM emitted_tuples
WHERE source = 'word'
UNION ALL
SELECT tuple_id, 'exclaim1' AS branch, coalesce(word, 'null') || '!! exclaim1' AS word FROM emitted_tuples
WHERE source = 'sentence'
"""


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tagged tuple delivered to both subscribers of its stage in the standard graph."""
    tuples = emitted_tuples(spark, tables_dir).select("tuple_id", "source", "word")
    src = F.col("source")
    tagged_word = (F.when(src == "sentence", tagged(F.col("word"), "exclaim1"))
                   .when(src == "word", tagged(F.col("word"), "exclaim2")))
    subscribers = (F.when(src == "sentence", F.array(F.lit("Saver"), F.lit("Saver3")))
                   .when(src == "word", F.array(F.lit("exclaim3"), F.lit("Saver3"))))
    routed = tuples.filter(src.isin("word", "sentence")).select(
        "tuple_id", tagged_word.alias("word"), subscribers.alias("_subs"))
    return routing.fan_out(routed, F.col("_subs")).select("tuple_id", "subscriber", "word")


FAN_OUT_SQL = """
SELECT tuple_id, unnest(['Saver', 'Saver3']) AS subscriber, coalesce(word, 'null') || '!! exclaim1' AS word
FROM emitted_tuples WHERE source = 'sentence'
UNION ALL
SELECT tuple_id, unnest(['exclaim3', 'Saver3']) AS subscriber, coalesce(word, 'null') || '!! exclaim2' AS word
FROM emitted_tuples WHERE source = 'word'
"""


def shuffle_rebalance(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """All landed rows spread evenly over ``n`` tasks, each with the slot that holds it."""
    return routing.rebalance(emitted_tuples(spark, tables_dir), n)


def letter_source(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A stand-in letter source: one seeded uniform draw from A-D per landed word tuple."""
    return stages.letter_source(emitted_tuples(spark, tables_dir), seed)


def sentence_source(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A stand-in sentence source: one seeded uniform draw of five fixed sentences per landed sentence tuple."""
    return stages.sentence_source(emitted_tuples(spark, tables_dir), seed)


def tuple_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed tuple with the number of copies that arrived."""
    return tuple_reports.redelivery_counts(emitted_tuples(spark, tables_dir))


TUPLE_REDELIVERY_DEDUP_SQL = """
SELECT tuple_id, any_value(run_id) AS run_id, any_value(source) AS source, any_value(task) AS task,
       any_value(seq) AS seq, any_value(host) AS host, any_value(word) AS word, any_value(date) AS date,
       any_value(emitted_at) AS emitted_at, any_value(received_at) AS received_at, count(*) AS copies
FROM emitted_tuples GROUP BY tuple_id
"""


def seq_gap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples lost before landing, as gaps in each source task's sequence numbers."""
    return tuple_reports.seq_gaps(emitted_tuples(spark, tables_dir))


SEQ_GAP_DETECTION_SQL = """
WITH s AS (SELECT DISTINCT run_id, source, task, seq FROM emitted_tuples),
p AS (SELECT *, coalesce(lag(seq) OVER (PARTITION BY run_id, source, task ORDER BY seq), -1) AS after_seq FROM s)
SELECT run_id, source, task, after_seq, seq AS before_seq, seq - after_seq - 1 AS missing FROM p
WHERE seq - after_seq > 1
"""

_DISTINCT_TUPLES = "WITH d AS (SELECT * FROM emitted_tuples QUALIFY row_number() OVER (PARTITION BY tuple_id) = 1)"


def task_stall_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses over five seconds between consecutive tuples of a source task."""
    return tuple_reports.task_stalls(emitted_tuples(spark, tables_dir))


TASK_STALL_DETECTION_SQL = _DISTINCT_TUPLES + """
, p AS (SELECT run_id, source, task, seq, emitted_at,
               lag(emitted_at) OVER (PARTITION BY run_id, source, task ORDER BY seq, tuple_id) AS prev
        FROM d WHERE emitted_at IS NOT NULL)
SELECT run_id, source, task, seq, prev AS stall_start, (epoch_us(emitted_at) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE (epoch_us(emitted_at) - epoch_us(prev)) / 1e6 > 5
"""


def emit_burst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of each source task, split by silences over thirty seconds."""
    return tuple_reports.burst_sessions(emitted_tuples(spark, tables_dir))


EMIT_BURST_SESSIONS_SQL = _DISTINCT_TUPLES + """
, p AS (SELECT run_id, source, task, emitted_at,
               lag(emitted_at) OVER (PARTITION BY run_id, source, task ORDER BY emitted_at, tuple_id) AS prev
        FROM d WHERE emitted_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR (epoch_us(emitted_at) - epoch_us(prev)) > 30000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_id, source, task ORDER BY emitted_at ROWS UNBOUNDED PRECEDING) AS sid
      FROM p)
SELECT run_id, source, task, min(emitted_at) AS session_start, max(emitted_at) AS session_end, count(*) AS tuples
FROM s GROUP BY run_id, source, task, sid
"""


def emit_rate_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuple count, active span and average emit rate of each source task per run."""
    return tuple_reports.emit_rates(emitted_tuples(spark, tables_dir))


EMIT_RATE_PER_TASK_SQL = _DISTINCT_TUPLES + """
SELECT run_id, source, task, count(*) AS tuples, min(emitted_at) AS first_emit, max(emitted_at) AS last_emit,
       CASE WHEN epoch_us(max(emitted_at)) - epoch_us(min(emitted_at)) > 0
            THEN (count(emitted_at) - 1) / ((epoch_us(max(emitted_at)) - epoch_us(min(emitted_at))) / 1e6) END
         AS rate_per_second
FROM d GROUP BY run_id, source, task
"""


def sliding_emit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples per source in one-minute windows sliding every thirty seconds."""
    return tuple_reports.sliding_rate(emitted_tuples(spark, tables_dir))


SLIDING_EMIT_RATE_SQL = _DISTINCT_TUPLES + """
, w AS (SELECT source, make_timestamp((epoch_us(emitted_at) // 30000000 - k) * 30000000) AS window_start
        FROM d, (SELECT unnest([0, 1]) AS k) WHERE emitted_at IS NOT NULL)
SELECT source, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS tuples
FROM w GROUP BY source, window_start
"""


def payload_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload sizes, emptiness and very long values per source."""
    return tuple_reports.payload_profile(emitted_tuples(spark, tables_dir))


PAYLOAD_LENGTH_PROFILE_SQL = _DISTINCT_TUPLES + r"""
SELECT source, count(*) AS tuples, count(*) FILTER (WHERE word IS NULL) AS null_words,
       count(*) FILTER (WHERE word = '') AS empty_words, max(length(word))::BIGINT AS max_chars,
       avg(length(word)) AS avg_chars, count(*) FILTER (WHERE length(word) > 10000) AS long_words,
       count(*) FILTER (WHERE regexp_matches(word, '^\s|\s$')) AS spaced_words
FROM d GROUP BY source
"""


def payload_variant_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples per payload after folding case, white space and Unicode form, with its raw spellings."""
    return tuple_reports.payload_variants(emitted_tuples(spark, tables_dir))


PAYLOAD_VARIANT_FREQUENCY_SQL = _DISTINCT_TUPLES + r"""
, n AS (SELECT source, word,
               lower(regexp_replace(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                 AS norm_payload FROM d WHERE word IS NOT NULL)
SELECT source, norm_payload, count(*) AS tuples, count(DISTINCT word) AS variants FROM n GROUP BY source, norm_payload
"""


def sampled_tuple_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of distinct tuples for manual audit."""
    return tuple_reports.sample_tuples(emitted_tuples(spark, tables_dir), fraction, seed)


def distinct_payloads_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct payloads per source and day (about 1% standard error)."""
    return tuple_reports.distinct_payloads(emitted_tuples(spark, tables_dir))


def event_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and emit hour: how many tuples landed over ten minutes late, and how late."""
    return tuple_reports.arrival_lag(emitted_tuples(spark, tables_dir))


EVENT_ARRIVAL_LAG_SQL = _DISTINCT_TUPLES + """
, l AS (SELECT source, date_trunc('hour', emitted_at) AS hour, (epoch_us(received_at) - epoch_us(emitted_at)) / 1e6 AS lag
        FROM d WHERE emitted_at IS NOT NULL)
SELECT source, hour, count(*) AS tuples, count(*) FILTER (WHERE lag > 600) AS late, max(lag) AS max_lag,
       avg(lag) AS avg_lag FROM l GROUP BY source, hour
"""


def tuple_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source clock text of each tuple parsed, and its distance from the recorded emit instant."""
    return tuple_reports.date_parse(emitted_tuples(spark, tables_dir))


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tuple's one-second bucket text in UTC and in New York time."""
    return tuple_reports.time_buckets(emitted_tuples(spark, tables_dir))


TIME_BUCKET_SQL = _DISTINCT_TUPLES + f"""
SELECT tuple_id, strftime(emitted_at, {DATE_TEXT_UTC}) AS bucket_utc,
       strftime(timezone('America/New_York', emitted_at), '%a %b %d %H:%M:%S ')
         || CASE WHEN epoch(timezone('America/New_York', emitted_at)) - epoch(emitted_at::TIMESTAMP) = -14400
                 THEN 'EDT' ELSE 'EST' END
         || strftime(timezone('America/New_York', emitted_at), ' %Y') AS bucket_new_york
FROM d
"""


def time_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-1 keys for routes 0 and 1 of every timed tuple, embedding its emit instant."""
    return tuple_reports.tuple_keys(emitted_tuples(spark, tables_dir))


def write_error_isolation_status(tuples: DataFrame) -> DataFrame:
    """Accepted or rejected, with the reason, for every distinct tuple."""
    reason = tuple_reports.validation_reason()
    return (tuple_reports.distinct_tuples(tuples).withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")))


WRITE_ERROR_ISOLATION_SQL = _DISTINCT_TUPLES + """
SELECT tuple_id, CASE WHEN r IS NULL THEN 'accepted' ELSE 'rejected' END AS status, r AS reason
FROM (SELECT tuple_id, CASE WHEN source IS NULL OR source NOT IN ('word', 'sentence') THEN 'unknown_source'
                            WHEN emitted_at IS NULL THEN 'missing_emitted_at' END AS r FROM d)
"""


SAVER_ROW_SQL = _DISTINCT_TUPLES + f"""
, s AS (SELECT tuple_id, word, date, emitted_at + INTERVAL 2 SECOND AS saved_at FROM d WHERE emitted_at IS NOT NULL),
k AS (SELECT *, epoch_us(saved_at) * 10 + 122192928000000000 AS ticks FROM s)
SELECT tuple_id, strftime(saved_at, {DATE_TEXT_UTC}) AS minute, coalesce(date, 'no time') AS processtime,
       printf('%08x-%04x-%04x-%04x-%012x', ticks & 4294967295, (ticks >> 32) & 65535, ((ticks >> 48) & 4095) | 4096,
              32768, tuple_id | 1099511627776) AS interaction_time,
       coalesce(word, 'null') AS value, 'Saver' AS saverid, 'worker-0/127.0.0.1' AS host, saved_at
FROM k
"""

TUPLE_DATE_PARSE_SQL = _DISTINCT_TUPLES + f"""
, p AS (SELECT tuple_id, emitted_at, {parse_text_sql('date')} AS text_at,
               CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$')
                    THEN try(strptime(date, '%Y-%m-%dT%H:%M:%SZ')) END AS iso_at FROM d)
SELECT tuple_id, coalesce(text_at, iso_at) AS date_at,
       (epoch(coalesce(text_at, iso_at)) - epoch(date_trunc('second', emitted_at)))::BIGINT AS skew_seconds,
       CASE WHEN text_at IS NOT NULL THEN 'text' WHEN iso_at IS NOT NULL THEN 'iso' END AS date_format
FROM p
"""


def landing_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: tuples, redelivered copies, tuples lost before landing, late and untimed tuples."""
    return tuple_reports.landing_health(emitted_tuples(spark, tables_dir))


LANDING_HEALTH_SQL = """
WITH r AS (SELECT run_id, source, count(*) AS rows FROM emitted_tuples GROUP BY ALL),
d AS (SELECT * FROM emitted_tuples QUALIFY row_number() OVER (PARTITION BY tuple_id) = 1),
t AS (SELECT run_id, source, count(*) AS tuples,
             count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(emitted_at)) / 1e6 > 600) AS late,
             count(*) FILTER (WHERE emitted_at IS NULL) AS untimed FROM d GROUP BY ALL),
s AS (SELECT DISTINCT run_id, source, task, seq FROM emitted_tuples),
g AS (SELECT run_id, source, seq - coalesce(lag(seq) OVER (PARTITION BY run_id, source, task ORDER BY seq), -1) - 1
             AS missing FROM s),
l AS (SELECT run_id, source, sum(missing)::BIGINT AS lost FROM g WHERE missing > 0 GROUP BY ALL)
SELECT t.run_id, t.source, t.tuples, r.rows - t.tuples AS copies, coalesce(l.lost, 0) AS lost, t.late, t.untimed
FROM t JOIN r ON t.run_id IS NOT DISTINCT FROM r.run_id AND t.source IS NOT DISTINCT FROM r.source
LEFT JOIN l ON t.run_id IS NOT DISTINCT FROM l.run_id AND t.source IS NOT DISTINCT FROM l.source
"""


def load_test_source(spark: SparkSession, tables_dir: str, factor: int = 10, seed: int = 42) -> DataFrame:
    """Ten times the recorded traffic, minute by minute, with payloads drawn from the recorded ones."""
    return load_test.multiplied_traffic(emitted_tuples(spark, tables_dir), factor, seed)
