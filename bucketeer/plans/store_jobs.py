"""Jobs over the store's write log, each a function of (spark, tables folder).

Each job reads the tables with explicit schemas and returns a DataFrame. The
``*_SQL`` constants restate what a job returns in DuckDB SQL over the same
tables (registered as views under their table names); the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.functions.timeuuid import uuid_instant
from bucketeer.operators import keyed, search, store_reports
from bucketeer.operators.stages import SENTENCES
from bucketeer.plans import write_jobs
from bucketeer.plans.sql_parts import LWW_CTE, parse_text_sql, saved_at_sql
from bucketeer.session import fresh_folder
from bucketeer.sources.tables import emitted_tuples, saver_writes, worker_hosts

SAVED_AT = saved_at_sql("interaction_time")


def keyed_upsert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the store holds: one per key, last write wins per column, with the write count."""
    return keyed.last_write_wins(saver_writes(spark, tables_dir)).select(
        "minute", "interaction_time", "processtime", "value", "saverid", "host", "writetime", "writes")


KEYED_UPSERT_SQL = LWW_CTE + """
SELECT minute, interaction_time, processtime, value, saverid, host, writetime, writes FROM lww
"""


def key_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once: plain retries, ties at the newest write time, overwrites."""
    return keyed.key_conflicts(saver_writes(spark, tables_dir))


KEY_CONFLICT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM saver_writes),
k AS (
  SELECT minute, interaction_time, count(*) AS distinct_rows,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         max(writetime) AS top_writetime
  FROM d GROUP BY minute, interaction_time HAVING count(*) >= 2
), t AS (
  SELECT d.minute, d.interaction_time, count(*) AS n_top
  FROM d JOIN k ON d.minute = k.minute AND d.interaction_time = k.interaction_time AND d.writetime = k.top_writetime
  GROUP BY d.minute, d.interaction_time
)
SELECT k.minute, k.interaction_time, k.distinct_rows, k.distinct_values, k.top_writetime,
       t.n_top >= 2 AS tie_at_top,
       CASE WHEN k.distinct_values = 1 THEN 'retry' WHEN t.n_top >= 2 THEN 'tie' ELSE 'overwrite' END AS kind
FROM k JOIN t ON k.minute = t.minute AND k.interaction_time = t.interaction_time
"""


def bucket_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys and distinct writing hosts per one-second bucket text and saver."""
    return store_reports.bucket_row_counts(saver_writes(spark, tables_dir))


BUCKET_ROW_COUNTS_SQL = LWW_CTE + """
SELECT minute, saverid, count(*) AS keys, count(DISTINCT host) AS hosts FROM lww GROUP BY minute, saverid
"""


def per_minute_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys per saver and true UTC minute, with the busiest second inside it."""
    return store_reports.per_minute_throughput(saver_writes(spark, tables_dir))


PER_MINUTE_THROUGHPUT_SQL = LWW_CTE + f"""
, s AS (SELECT saverid, {SAVED_AT} AS saved_at FROM lww),
p AS (SELECT saverid, date_trunc('minute', saved_at) AS minute_start, date_trunc('second', saved_at) AS sec,
             count(*) AS n FROM s WHERE saved_at IS NOT NULL GROUP BY ALL)
SELECT saverid, minute_start, sum(n)::BIGINT AS keys, max(n) AS busiest_second_keys FROM p GROUP BY saverid, minute_start
"""


def throughput_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where a saver stored more than its mean plus four standard deviations."""
    return store_reports.throughput_spikes(saver_writes(spark, tables_dir))


THROUGHPUT_SPIKE_DETECTION_SQL = PER_MINUTE_THROUGHPUT_SQL.replace(
    "SELECT saverid, minute_start, sum(n)::BIGINT AS keys, max(n) AS busiest_second_keys FROM p GROUP BY saverid, minute_start",
    """, m AS (SELECT saverid, minute_start, sum(n)::BIGINT AS keys FROM p GROUP BY saverid, minute_start),
st AS (SELECT saverid, avg(keys) AS mean, stddev_pop(keys) AS stddev FROM m GROUP BY saverid)
SELECT m.saverid, m.minute_start, m.keys, st.mean, st.stddev FROM m JOIN st USING (saverid)
WHERE m.keys > st.mean + 4 * st.stddev""")


def hot_bucket_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets holding at least 1% of all distinct keys, the skew that defeats even placement."""
    return store_reports.hot_buckets(saver_writes(spark, tables_dir))


HOT_BUCKET_DETECTION_SQL = """
WITH t AS (SELECT count(*) AS total FROM (SELECT DISTINCT minute, interaction_time FROM saver_writes)),
b AS (SELECT minute, count(DISTINCT interaction_time) AS keys, count(DISTINCT saverid) AS savers
      FROM saver_writes GROUP BY minute)
SELECT minute, keys, keys / total AS share, savers FROM b, t WHERE keys >= 0.01 * total
"""


def newest_rows_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest stored keys of every bucket, the store's newest-first read."""
    return store_reports.newest_rows_per_bucket(saver_writes(spark, tables_dir))


NEWEST_ROWS_PER_BUCKET_SQL = LWW_CTE + f"""
, s AS (SELECT *, {SAVED_AT} AS saved_at FROM lww),
r AS (SELECT minute, row_number() OVER (PARTITION BY minute ORDER BY saved_at DESC, interaction_time DESC) AS position,
             interaction_time, saved_at, value, saverid FROM s WHERE saved_at IS NOT NULL)
SELECT minute, position::INT AS position, interaction_time, saved_at, value, saverid FROM r WHERE position <= 3
"""


def saver_balance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: does the shared saver hold as many keys as the two single-route savers together?"""
    return store_reports.saver_balance(saver_writes(spark, tables_dir))


SAVER_BALANCE_AUDIT_SQL = LWW_CTE + f"""
, s AS (SELECT saverid, CAST({SAVED_AT} AS DATE) AS day FROM lww)
SELECT day, count(*) FILTER (WHERE saverid = 'Saver') AS saver_rows,
       count(*) FILTER (WHERE saverid = 'Saver2') AS saver2_rows,
       count(*) FILTER (WHERE saverid = 'Saver3') AS saver3_rows,
       count(*) FILTER (WHERE saverid IS NULL OR saverid NOT IN ('Saver', 'Saver2', 'Saver3')) AS other_rows,
       count(*) FILTER (WHERE saverid = 'Saver3') - count(*) FILTER (WHERE saverid = 'Saver')
         - count(*) FILTER (WHERE saverid = 'Saver2') AS imbalance
FROM s WHERE day IS NOT NULL GROUP BY day
"""


def store_day_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per save day: keys, buckets, saved range, writing hosts and raw writes."""
    return store_reports.store_day_manifest(saver_writes(spark, tables_dir))


STORE_DAY_MANIFEST_SQL = LWW_CTE + f"""
, s AS (SELECT *, {SAVED_AT} AS saved_at FROM lww)
SELECT CAST(saved_at AS DATE) AS save_date, count(*) AS keys, count(DISTINCT minute) AS buckets,
       min(saved_at) AS first_saved, max(saved_at) AS last_saved, count(DISTINCT host) AS hosts,
       sum(writes)::BIGINT AS raw_rows
FROM s WHERE saved_at IS NOT NULL GROUP BY 1
"""


def host_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys per writing host, with registry details, unlisted hosts and writes after retirement."""
    return store_reports.host_activity(saver_writes(spark, tables_dir), worker_hosts(spark, tables_dir))


HOST_ACTIVITY_SUMMARY_SQL = LWW_CTE + f"""
, s AS (SELECT host, {SAVED_AT} AS saved_at FROM lww),
h AS (SELECT host, any_value(rack) AS rack, any_value(time_zone) AS time_zone, any_value(retired_at) AS retired_at
      FROM worker_hosts GROUP BY host)
SELECT s.host, count(*) AS keys, min(saved_at) AS first_saved, max(saved_at) AS last_saved,
       bool_or(h.host IS NOT NULL) AS listed, any_value(h.rack) AS rack, any_value(h.time_zone) AS time_zone,
       count(*) FILTER (WHERE saved_at >= h.retired_at) AS after_retired
FROM s LEFT JOIN h ON s.host = h.host GROUP BY s.host
"""


def late_write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct writes per day and saver that reached the store over a minute after their key time."""
    return store_reports.late_writes(saver_writes(spark, tables_dir))


LATE_WRITE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM saver_writes),
s AS (SELECT saverid, {SAVED_AT} AS saved_at, writetime FROM d),
x AS (SELECT saverid, saved_at, writetime - epoch_us(saved_at) AS delay FROM s WHERE saved_at IS NOT NULL)
SELECT CAST(saved_at AS DATE) AS day, saverid, count(*) AS writes,
       count(*) FILTER (WHERE delay > 60000000) AS late_writes, max(delay) / 1000000.0 AS max_delay_seconds
FROM x GROUP BY 1, 2
"""

_LATENCY_CTE = LWW_CTE + f"""
, s AS (SELECT saverid, {SAVED_AT} AS saved_at, {parse_text_sql('processtime')} AS pt FROM lww),
l AS (SELECT saverid, saved_at, (epoch_us(saved_at) - epoch_us(pt)) / 1000000.0 AS latency
      FROM s WHERE saved_at IS NOT NULL AND pt IS NOT NULL)
"""


def save_latency_by_saver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from the last tagging stage to the save, per saver and UTC hour."""
    return store_reports.save_latency_by_hour(saver_writes(spark, tables_dir))


SAVE_LATENCY_BY_SAVER_SQL = _LATENCY_CTE + """
SELECT saverid, date_trunc('hour', saved_at) AS hour, count(*) AS row_count, avg(latency) AS avg_latency,
       max(latency) AS max_latency, count(*) FILTER (WHERE latency < 0) AS negatives
FROM l GROUP BY 1, 2
"""


def save_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail save latency per saver and day (rank error 1e-4)."""
    return store_reports.save_latency_quantiles(saver_writes(spark, tables_dir))


def bucket_uuid_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose bucket text and key instant fall in different seconds."""
    return store_reports.bucket_uuid_mismatch(saver_writes(spark, tables_dir))


BUCKET_UUID_MISMATCH_SQL = f"""
WITH k AS (SELECT DISTINCT minute, interaction_time FROM saver_writes),
p AS (SELECT minute, interaction_time, {parse_text_sql('minute')} AS minute_at, {SAVED_AT} AS saved_at FROM k)
SELECT minute, interaction_time, minute_at, saved_at,
       (epoch(date_trunc('second', saved_at)) - epoch(minute_at))::BIGINT AS diff_seconds
FROM p WHERE minute_at IS NOT NULL AND saved_at IS NOT NULL
  AND epoch(date_trunc('second', saved_at)) <> epoch(minute_at)
"""


def stored_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and stage-time texts, written in each host's zone, as UTC instants and a UTC bucket text."""
    return store_reports.stored_time_parse(saver_writes(spark, tables_dir))


STORED_TIME_PARSE_SQL = f"""
WITH p AS (SELECT minute, interaction_time, writetime, {parse_text_sql('minute')} AS minute_at,
                  {parse_text_sql('processtime')} AS processtime_at FROM saver_writes)
SELECT minute, interaction_time, writetime, minute_at, processtime_at,
       strftime(minute_at, '%a %b %d %H:%M:%S UTC %Y') AS minute_utc FROM p
"""


def time_uuid_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, variant, instant, clock sequence and node of every distinct store key."""
    return store_reports.time_uuid_decode(saver_writes(spark, tables_dir))


TIME_UUID_DECODE_SQL = r"""
WITH k AS (SELECT DISTINCT interaction_time AS it FROM saver_writes),
w AS (SELECT it, regexp_matches(it, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') AS ok
      FROM k),
f AS (SELECT it, ok, CASE WHEN ok THEN ('0x' || substr(it, 15, 1))::INT END AS version FROM w)
SELECT it AS interaction_time, version,
       CASE WHEN ok THEN CASE WHEN (('0x' || substr(it, 20, 1))::INT >> 2) = 2 THEN 'rfc4122' ELSE 'other' END END
         AS variant,
       CASE WHEN version = 1 THEN make_timestamp(((((('0x' || substr(it, 16, 3))::BIGINT << 48)
         | (('0x' || substr(it, 10, 4))::BIGINT << 32) | ('0x' || substr(it, 1, 8))::BIGINT) // 10)
         - 12219292800000000)) END AS uuid_time,
       CASE WHEN version = 1 THEN (('0x' || substr(it, 20, 4))::INT & 16383) END AS clock_seq,
       CASE WHEN version = 1 THEN ('0x' || substr(it, 25, 12))::BIGINT END AS node
FROM f
"""


def tag_chain_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored value split into its payload and the stage tags appended to it."""
    return store_reports.tag_chain_parse(saver_writes(spark, tables_dir))


TAG_CHAIN_PARSE_SQL = r"""
WITH v AS (SELECT DISTINCT value FROM saver_writes),
r AS (SELECT value, regexp_extract(value, '((?:!! [^ !]+)+)$', 1) AS run FROM v)
SELECT value,
       CASE WHEN value IS NOT NULL THEN left(value, length(value) - length(run)) END AS payload,
       CASE WHEN value IS NULL THEN NULL WHEN run = '' THEN []::VARCHAR[]
            ELSE string_split(run, '!! ')[2:] END AS tags
FROM r
"""


def route_conformance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys whose tag chain none of their saver's routes in the standard graph could produce."""
    return store_reports.route_conformance(saver_writes(spark, tables_dir))


ROUTE_CONFORMANCE_AUDIT_SQL = LWW_CTE + r"""
, t AS (SELECT minute, interaction_time, saverid, value,
               CASE WHEN value IS NULL THEN NULL
                    WHEN regexp_extract(value, '((?:!! [^ !]+)+)$', 1) = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_extract(value, '((?:!! [^ !]+)+)$', 1), '!! ')[2:] END AS tags
        FROM lww),
p AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN saverid IS NULL OR saverid NOT IN ('Saver', 'Saver2', 'Saver3') THEN 'unknown_saver'
                     WHEN (saverid = 'Saver' AND tags = ['exclaim1'])
                       OR (saverid = 'Saver2' AND tags = ['exclaim2', 'exclaim3'])
                       OR (saverid = 'Saver3' AND (tags = ['exclaim1'] OR tags = ['exclaim2'])) THEN NULL
                     ELSE 'bad_tags' END AS problem FROM t)
SELECT minute, interaction_time, saverid, tags, problem FROM p WHERE problem IS NOT NULL
"""


def top_payloads_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most stored payloads, tags removed, per day and saver."""
    return store_reports.top_payloads(saver_writes(spark, tables_dir))


TOP_PAYLOADS_PER_DAY_SQL = LWW_CTE + f"""
, s AS (SELECT saverid, CAST({SAVED_AT} AS DATE) AS day,
               left(value, length(value) - length(regexp_extract(value, '((?:!! [^ !]+)+)$', 1))) AS payload
        FROM lww WHERE value IS NOT NULL),
c AS (SELECT day, saverid, payload, count(*) AS keys FROM s WHERE day IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, saverid ORDER BY keys DESC, payload ASC) AS payload_rank FROM c)
SELECT day, saverid, payload_rank::INT AS payload_rank, payload, keys FROM r WHERE payload_rank <= 10
"""


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: rows the standard graph should have stored for emitted tuples against stored keys."""
    return store_reports.delivery_reconciliation(emitted_tuples(spark, tables_dir), saver_writes(spark, tables_dir))


DELIVERY_RECONCILIATION_SQL = f"""
WITH e AS (SELECT date_trunc('hour', emitted_at) AS hour, count(DISTINCT tuple_id) AS routed_tuples
           FROM emitted_tuples WHERE source IN ('word', 'sentence') AND emitted_at IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT minute, interaction_time FROM saver_writes),
s AS (SELECT date_trunc('hour', {SAVED_AT}) AS hour, count(*) AS stored_keys FROM k
      WHERE {SAVED_AT} IS NOT NULL GROUP BY 1)
SELECT coalesce(e.hour, s.hour) AS hour, coalesce(routed_tuples, 0) AS routed_tuples,
       2 * coalesce(routed_tuples, 0) AS expected_rows, coalesce(stored_keys, 0) AS stored_keys,
       2 * coalesce(routed_tuples, 0) - coalesce(stored_keys, 0) AS gap
FROM e FULL OUTER JOIN s ON e.hour = s.hour
"""


def heavy_buckets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest buckets of the write log from small per-task summaries (error under 0.05% of rows)."""
    return store_reports.heavy_buckets(saver_writes(spark, tables_dir))


def bucket_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day's rows per hour for each saver, from its hour-of-day load profile."""
    return store_reports.hourly_load_forecast(store_reports.hourly_keys(saver_writes(spark, tables_dir)))


def bucket_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write with its newest-first rank inside its bucket text."""
    return store_reports.bucket_rank(saver_writes(spark, tables_dir))


BUCKET_RANK_SQL = f"""
WITH s AS (SELECT minute, interaction_time, writetime, {SAVED_AT} AS saved_at FROM saver_writes)
SELECT minute, interaction_time, writetime, saved_at,
       rank() OVER (PARTITION BY minute ORDER BY saved_at DESC NULLS LAST, interaction_time DESC) AS bucket_rank
FROM s
"""


def time_range_read(spark: SparkSession, tables_dir: str, start: str = "2026-03-04 13:00:00",
                    end: str = "2026-03-04 14:00:00") -> DataFrame:
    """Stored rows saved in a UTC time range, newest first, read from the day-partitioned store.

    The days of the write log that overlap the range are imported into a
    store table (one row per key), and the range read touches only those
    save-day partitions.
    """
    table, location = write_jobs.fresh_table(spark, "range_store")
    day = F.to_date(uuid_instant(F.col("interaction_time")))
    overlapping = saver_writes(spark, tables_dir).filter(
        day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    write_jobs.run_store_import(overlapping, table, location, fresh_folder(spark, "quarantine"))
    rows = write_jobs.read_time_range(spark, table, start, end)
    return store_reports.number_newest_first(rows)


TIME_RANGE_READ_SQL = LWW_CTE + f"""
, s AS (SELECT *, {SAVED_AT} AS saved_at FROM lww)
SELECT row_number() OVER (ORDER BY saved_at DESC, interaction_time DESC, minute DESC) AS position,
       minute, processtime, interaction_time, value, saverid, host, saved_at
FROM s WHERE saved_at >= TIMESTAMP '2026-03-04 13:00:00' AND saved_at < TIMESTAMP '2026-03-04 14:00:00'
"""


def bucket_zone_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instants stored under two or more bucket texts because hosts wrote them in different zones."""
    return store_reports.zone_split_buckets(saver_writes(spark, tables_dir))


BUCKET_ZONE_SPLIT_SQL = f"""
WITH k AS (SELECT DISTINCT minute, interaction_time FROM saver_writes),
p AS (SELECT minute, {parse_text_sql('minute')} AS minute_at FROM k)
SELECT minute_at, count(DISTINCT minute) AS bucket_texts, count(*) AS keys,
       list_sort(list_distinct(list(regexp_extract(minute, ' ([A-Za-z]+) \\d{{4}}$', 1)))) AS zones
FROM p WHERE minute_at IS NOT NULL GROUP BY minute_at HAVING count(DISTINCT minute) > 1
"""


def host_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, the distance between bucket texts and key instants, to find drifting clocks."""
    return store_reports.host_clock_skew(saver_writes(spark, tables_dir))


HOST_CLOCK_SKEW_SQL = LWW_CTE + f"""
, s AS (SELECT host, {SAVED_AT} AS saved_at, {parse_text_sql('minute')} AS minute_at FROM lww),
k AS (SELECT host, saved_at, (epoch(minute_at) - epoch(date_trunc('second', saved_at)))::BIGINT AS skew FROM s
      WHERE saved_at IS NOT NULL AND minute_at IS NOT NULL)
SELECT host, date_trunc('hour', saved_at) AS hour, count(*) AS keys, count(*) FILTER (WHERE skew <> 0) AS skewed_keys,
       min(skew) AS min_skew_seconds, max(skew) AS max_skew_seconds, avg(skew) AS avg_skew_seconds
FROM k GROUP BY 1, 2
"""


def saver_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each write of a key written more than once, numbered in write order, with its delay and whether the value changed."""
    return store_reports.retry_chains(saver_writes(spark, tables_dir))


SAVER_RETRY_CHAINS_SQL = """
WITH d AS (SELECT DISTINCT * FROM saver_writes),
r AS (SELECT minute, interaction_time FROM d GROUP BY ALL HAVING count(*) >= 2),
c AS (SELECT d.* FROM d SEMI JOIN r ON d.minute = r.minute AND d.interaction_time = r.interaction_time),
o AS (SELECT *, row_number() OVER w AS attempt, lag(writetime) OVER w AS pw, lag(value) OVER w AS pv
      FROM c WINDOW w AS (PARTITION BY minute, interaction_time
                          ORDER BY writetime, host NULLS FIRST, saverid NULLS FIRST, value NULLS FIRST,
                                   processtime NULLS FIRST))
SELECT minute, interaction_time, attempt, writetime, host, saverid, value, processtime,
       writetime - pw AS micros_since_previous,
       (attempt > 1 AND value IS DISTINCT FROM pv) AS value_changed
FROM o
"""


def host_zone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered host, stored keys whose bucket text uses the zone its registry entry implies, and the zones seen."""
    return store_reports.host_zone_audit(saver_writes(spark, tables_dir), worker_hosts(spark, tables_dir))


HOST_ZONE_AUDIT_SQL = LWW_CTE + f"""
, h AS (SELECT host, any_value(time_zone) AS time_zone FROM worker_hosts GROUP BY host),
s AS (SELECT l.host, h.time_zone, {SAVED_AT} AS saved_at,
             regexp_extract(l.minute, ' ([A-Za-z]+) \\d{{4}}$', 1) AS written
      FROM lww l JOIN h ON l.host = h.host),
e AS (SELECT *, (epoch(timezone(time_zone, saved_at::TIMESTAMPTZ)) - epoch(saved_at)) / 60 AS off FROM s
      WHERE saved_at IS NOT NULL),
x AS (SELECT *, CASE time_zone
        WHEN 'UTC' THEN 'UTC'
        WHEN 'America/New_York' THEN CASE WHEN off = -300 THEN 'EST' ELSE 'EDT' END
        WHEN 'Europe/London' THEN CASE WHEN off = 0 THEN 'GMT' ELSE 'BST' END
        WHEN 'Europe/Berlin' THEN CASE WHEN off = 60 THEN 'CET' ELSE 'CEST' END
        WHEN 'Asia/Kolkata' THEN 'IST'
        WHEN 'Australia/Sydney' THEN CASE WHEN off = 600 THEN 'AEST' ELSE 'AEDT' END END AS expected FROM e)
SELECT host, time_zone, count(*) AS keys, count(*) FILTER (WHERE written = expected) AS matching,
       count(*) FILTER (WHERE written IS DISTINCT FROM expected OR expected IS NULL) AS mismatching,
       list_sort(list_distinct(list(written))) AS zones_written
FROM x GROUP BY host, time_zone
"""


def payload_search(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = tuple(SENTENCES)) -> DataFrame:
    """The stored payloads that best match each phrase, found through a new word index."""
    texts, words = fresh_folder(spark, "payload_texts"), fresh_folder(spark, "payload_words")
    search.index_payloads(saver_writes(spark, tables_dir), texts, words)
    return search.search_payloads(spark, texts, words, phrases)


PAYLOAD_SEARCH_SQL = LWW_CTE + rf""",
p AS (SELECT left(value, length(value) - length(regexp_extract(value, '((?:!! [^ !]+)+)$', 1))) AS payload, {SAVED_AT} AS saved_at
      FROM lww WHERE value IS NOT NULL),
w AS (SELECT list_filter(regexp_split_to_array(lower(nfc_normalize(payload)),
               '[\x{{09}}-\x{{0D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+'),
             lambda x: x <> '') AS words, saved_at FROM p),
t AS (SELECT array_to_string(words, ' ') AS text, any_value(list_distinct(words)) AS words, count(*) AS keys, max(saved_at) AS last_saved_at
      FROM w WHERE len(words) > 0 GROUP BY 1),
n AS (SELECT word, ln((SELECT count(*) FROM t) / count(*)) AS weight FROM (SELECT unnest(words) AS word FROM t) GROUP BY word),
q AS (SELECT phrase, unnest(list_distinct(string_split(phrase, ' '))) AS word FROM (SELECT unnest({SENTENCES}) AS phrase)),
s AS (SELECT phrase, text, round(sum(weight), 6) AS score, any_value(keys) AS keys, any_value(last_saved_at) AS last_saved_at
      FROM q JOIN n USING (word) JOIN (SELECT text, keys, last_saved_at, unnest(words) AS word FROM t) USING (word) GROUP BY phrase, text)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY score DESC, keys DESC, encode(text)))::INT AS match_rank,
       text, score, keys, last_saved_at
FROM s WHERE score > 0 QUALIFY match_rank <= 20
"""
