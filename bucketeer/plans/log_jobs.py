"""Jobs over worker logs, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketeer.operators import log_reports
from bucketeer.sources.tables import worker_hosts, worker_log

_DISTINCT_LINES = "WITH d AS (SELECT * FROM worker_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)"
_ERROR_CLASS = r"CASE WHEN regexp_matches(message, '^.*?: (.*?): ', 's') THEN regexp_extract(message, '^.*?: (.*?): ', 1, 's') END"


def failures_per_rack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged write failures per rack and day, with the failing hosts' failure share."""
    return log_reports.failures_per_rack(worker_log(spark, tables_dir), worker_hosts(spark, tables_dir))


FAILURES_PER_RACK_SQL = _DISTINCT_LINES + """
, h AS (SELECT host, CAST(logged_at AS DATE) AS day, count(*) FILTER (WHERE starts_with(message, 'write failed for '))
               AS failures, count(*) AS lines FROM d GROUP BY 1, 2 HAVING failures > 0),
r AS (SELECT hostname, any_value(rack) AS rack FROM worker_hosts GROUP BY hostname)
SELECT r.rack, day, sum(failures)::BIGINT AS failures, count(*) AS hosts, sum(lines)::BIGINT AS lines,
       sum(failures) / sum(lines) AS failure_share
FROM h LEFT JOIN r ON h.host = r.hostname GROUP BY r.rack, day
"""


def write_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged store write failures per saver, hour and error class."""
    return log_reports.write_failures(worker_log(spark, tables_dir))


WRITE_FAILURE_SUMMARY_SQL = _DISTINCT_LINES + f"""
SELECT component, date_trunc('hour', logged_at) AS hour, {_ERROR_CLASS} AS error_class, count(*) AS failures,
       count(DISTINCT host) AS hosts
FROM d WHERE starts_with(message, 'write failed for ') GROUP BY 1, 2, 3
"""


def log_emit_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted tuples recovered from debug log lines."""
    return log_reports.emitted_from_log(worker_log(spark, tables_dir))


LOG_EMIT_EXTRACTION_SQL = _DISTINCT_LINES + r"""
, e AS (SELECT log_id, logged_at, component, substr(message, 11) AS rest FROM d WHERE starts_with(message, 'Emitting: ')),
p AS (SELECT *, regexp_matches(rest, '^([^ ]*) ([^ ]*) (.*)$', 's') AS three,
             regexp_extract(rest, '^([^ ]*) ([^ ]*) (.*)$', 3, 's') AS tail FROM e)
SELECT log_id, logged_at, component,
       CASE WHEN three THEN regexp_extract(rest, '^([^ ]*) ([^ ]*) (.*)$', 1, 's') ELSE split_part(rest, ' ', 1) END
         AS emitter,
       CASE WHEN three THEN regexp_extract(rest, '^([^ ]*) ([^ ]*) (.*)$', 2, 's')
            WHEN contains(rest, ' ') THEN substr(rest, strpos(rest, ' ') + 1) END AS stream_id,
       CASE WHEN three AND regexp_matches(tail, '^\[(.*), (.*)\]$', 's') THEN regexp_extract(tail, '^\[(.*), (.*)\]$', 1, 's') END
         AS word,
       CASE WHEN three AND regexp_matches(tail, '^\[(.*), (.*)\]$', 's') THEN regexp_extract(tail, '^\[(.*), (.*)\]$', 2, 's') END
         AS date
FROM p
"""


def task_session_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and close lines of each component task paired into sessions with durations."""
    return log_reports.session_lifecycle(worker_log(spark, tables_dir))


TASK_SESSION_LIFECYCLE_SQL = _DISTINCT_LINES + """
, l AS (SELECT host, component, task, logged_at, message,
               lead(message) OVER w AS next_message, lead(logged_at) OVER w AS next_at
        FROM d WHERE message IN ('session opened', 'session closed') AND component IS NOT NULL
        WINDOW w AS (PARTITION BY host, component, task ORDER BY logged_at, log_id))
SELECT host, component, task, logged_at AS opened_at,
       CASE WHEN next_message = 'session closed' THEN next_at END AS closed_at,
       CASE WHEN next_message = 'session closed' THEN (epoch_us(next_at) - epoch_us(logged_at)) / 1e6 END
         AS duration_seconds
FROM l WHERE message = 'session opened'
"""


def worker_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log lines typed by kind and failure class, with their UTC date."""
    return log_reports.typed_events(worker_log(spark, tables_dir))


WORKER_LOG_EVENTS_SQL = _DISTINCT_LINES + f"""
SELECT log_id, logged_at, CAST(logged_at AS DATE) AS log_date, host, component, task, level,
       CASE WHEN starts_with(message, 'Emitting: ') THEN 'emit'
            WHEN starts_with(message, 'stored row for ') THEN 'store'
            WHEN starts_with(message, 'write failed for ') THEN 'write_failure'
            WHEN message = 'session opened' THEN 'session_open'
            WHEN message = 'session closed' THEN 'session_close'
            WHEN level = 'WARN' THEN 'warning' ELSE 'other' END AS kind,
       CASE WHEN starts_with(message, 'write failed for ') THEN {_ERROR_CLASS} END AS error_class,
       split_part(message, chr(10), 1) AS first_line
FROM d
"""


def stage_emit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples each stage or source emitted per minute, recovered from debug log lines."""
    return log_reports.stage_emit_rate(worker_log(spark, tables_dir))


STAGE_EMIT_RATE_SQL = "WITH x AS (" + LOG_EMIT_EXTRACTION_SQL + """)
SELECT emitter, date_trunc('minute', logged_at) AS minute_start, count(*) AS emits,
       count(*) FILTER (WHERE word IS NULL) AS unparsed
FROM x GROUP BY 1, 2
"""


def saver_write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored against failed writes per saver and hour, from the worker log."""
    return log_reports.write_outcomes(worker_log(spark, tables_dir))


SAVER_WRITE_OUTCOMES_SQL = _DISTINCT_LINES + """
SELECT component, date_trunc('hour', logged_at) AS hour,
       count(*) FILTER (WHERE starts_with(message, 'stored row for ')) AS stored,
       count(*) FILTER (WHERE starts_with(message, 'write failed for ')) AS failed,
       count(*) FILTER (WHERE starts_with(message, 'write failed for ')) / count(*) AS failure_share
FROM d WHERE starts_with(message, 'stored row for ') OR starts_with(message, 'write failed for ')
GROUP BY 1, 2
"""
