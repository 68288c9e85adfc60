"""Jobs over the log lines of traced tuples, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketeer.operators import traces
from bucketeer.plans.write_jobs import fresh_table
from bucketeer.sources.tables import emitted_tuples, topology_edges, tuple_trace
from bucketeer.store import tables as store


def run_dropped_row_recovery(tuples: DataFrame, trace: DataFrame, table: str, location: str, host: str) -> DataFrame:
    """Store the rows that traced tuples were owed but never got, keyed and timed as the graph would have.

    Rows whose ``(seq, route)`` the table already holds are left alone, so a rerun
    stores nothing twice. Returns what was missing, from the trace alone.
    """
    spark = tuples.sparkSession
    store.bootstrap_table(spark, table, store.PIPELINE_COLUMNS, location)
    owed = traces.owed_rows(tuples, trace, host)
    store.insert_new_keys(owed.select(*[name for name, _ in store.PIPELINE_COLUMNS]), table, key=["seq", "route"])
    return owed.select("seq", "route", "saverid", "value", "write_failed", "last_node")


def dropped_row_recovery(spark: SparkSession, tables_dir: str, host: str = "worker-0/127.0.0.1") -> DataFrame:
    """Rows owed to traced tuples that no log line shows as stored, rebuilt into a store table."""
    table, location = fresh_table(spark, "recovered")
    return run_dropped_row_recovery(emitted_tuples(spark, tables_dir), tuple_trace(spark, tables_dir), table, location, host)


def stage_latency_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between consecutive nodes of each route of the standard graph, over all traced tuples."""
    return traces.stage_latency(tuple_trace(spark, tables_dir))


def stage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traced tuples waiting before each node of the standard graph, minute by minute."""
    return traces.stage_backlog(tuple_trace(spark, tables_dir))


def observed_topology(spark: SparkSession, tables_dir: str, topology: str = "exclamation") -> DataFrame:
    """The graph that traced tuples really took beside the declared one."""
    return traces.observed_edges(tuple_trace(spark, tables_dir), topology_edges(spark, tables_dir), topology)


DROPPED_ROW_RECOVERY_SQL = """
WITH d AS (SELECT * FROM emitted_tuples QUALIFY row_number() OVER (PARTITION BY tuple_id) = 1),
routes(source, route, saverid, tags, nodes) AS (VALUES
  ('sentence', 0, 'Saver', '!! exclaim1', ['exclaim1', 'sentence']),
  ('word', 1, 'Saver2', '!! exclaim2!! exclaim3', ['exclaim3', 'exclaim2', 'word']),
  ('word', 2, 'Saver3', '!! exclaim2', ['exclaim2', 'word']),
  ('sentence', 3, 'Saver3', '!! exclaim1', ['exclaim1', 'sentence'])),
lines AS (SELECT tuple_id, list(message) AS messages FROM tuple_trace WHERE tuple_id IS NOT NULL GROUP BY tuple_id)
SELECT tuple_id AS seq, route::INT AS route, saverid, coalesce(word, 'null') || tags AS value,
       len(list_filter(messages, lambda m: starts_with(m, 'write failed for ' || saverid || ':'))) > 0 AS write_failed,
       list_filter(nodes, lambda n: len(list_filter(messages, lambda m: starts_with(m, 'Emitting: ' || n || ' '))) > 0)[1] AS last_node
FROM d JOIN routes USING (source) JOIN lines USING (tuple_id)
WHERE len(list_filter(messages, lambda m: starts_with(m, 'stored row for ' || saverid || ' '))) = 0
"""

STAGE_LATENCY_CHAIN_SQL = r"""
WITH t AS (SELECT tuple_id, regexp_extract(message, '^(Emitting: |stored row for )([^ ]*)', 2) AS node,
                  min(epoch_us(logged_at)) AS at
           FROM tuple_trace WHERE tuple_id IS NOT NULL AND regexp_matches(message, '^(Emitting: |stored row for )')
           GROUP BY 1, 2),
hops(route, hop, from_node, to_node) AS (VALUES
  (0, 1, 'sentence', 'exclaim1'), (0, 2, 'exclaim1', 'Saver'),
  (1, 1, 'word', 'exclaim2'), (1, 2, 'exclaim2', 'exclaim3'), (1, 3, 'exclaim3', 'Saver2'),
  (2, 1, 'word', 'exclaim2'), (2, 2, 'exclaim2', 'Saver3'),
  (3, 1, 'sentence', 'exclaim1'), (3, 2, 'exclaim1', 'Saver3'))
SELECT route, hop, from_node, to_node, count(*) AS tuples, median((b.at - a.at) / 1e6) AS median_delay,
       avg((b.at - a.at) / 1e6) AS avg_delay, max((b.at - a.at) / 1e6) AS max_delay
FROM hops JOIN t a ON a.node = from_node JOIN t b ON b.node = to_node AND a.tuple_id = b.tuple_id
GROUP BY 1, 2, 3, 4
"""

STAGE_BACKLOG_SQL = r"""
WITH t AS (SELECT tuple_id, regexp_extract(message, '^(Emitting: |stored row for )([^ ]*)', 2) AS node,
                  min(epoch_us(logged_at)) AS at
           FROM tuple_trace WHERE tuple_id IS NOT NULL AND regexp_matches(message, '^(Emitting: |stored row for )')
           GROUP BY 1, 2),
hops(a, b) AS (VALUES ('sentence', 'exclaim1'), ('exclaim1', 'Saver'), ('word', 'exclaim2'), ('exclaim2', 'exclaim3'),
                      ('exclaim3', 'Saver2'), ('exclaim2', 'Saver3'), ('exclaim1', 'Saver3')),
waits AS (SELECT b AS node, x.at AS s, y.at AS e FROM hops JOIN t x ON x.node = a JOIN t y ON y.node = b AND x.tuple_id = y.tuple_id
          WHERE y.at > x.at),
parts AS (SELECT node, s, e, unnest(range(s // 60000000, (e - 1) // 60000000 + 1)) AS m FROM waits),
cut AS (SELECT node, m, greatest(s, m * 60000000) AS s, least(e, (m + 1) * 60000000) AS e FROM parts),
peaks AS (SELECT x.node, x.m, x.s, count(*) AS n
          FROM (SELECT DISTINCT node, m, s FROM cut) x JOIN cut y ON x.node = y.node AND x.m = y.m AND y.s <= x.s AND x.s < y.e
          GROUP BY 1, 2, 3)
SELECT node, make_timestamp(m * 60000000) AS clock_minute, peak_waiting, avg_waiting
FROM (SELECT node, m, max(n) AS peak_waiting FROM peaks GROUP BY 1, 2)
JOIN (SELECT node, m, sum(e - s) / 6e7 AS avg_waiting FROM cut GROUP BY 1, 2) USING (node, m)
"""

OBSERVED_TOPOLOGY_SQL = r"""
WITH l AS (SELECT tuple_id, task, regexp_extract(message, '(?s)^Emitting: ([^ ]+) default \[(.*), .*\]$', ['node', 'v']) AS emitted,
                  regexp_extract(message, '(?s)^stored row for ([^ ]+) value=\[(.*)\]$', ['node', 'v']) AS stored
           FROM tuple_trace WHERE tuple_id IS NOT NULL),
sent AS (SELECT DISTINCT tuple_id, emitted.node AS a, emitted.v AS v FROM l WHERE emitted.node <> ''),
got AS (SELECT tuple_id, task, emitted.node AS b, emitted.v AS w, '!! ' || emitted.node AS tag FROM l WHERE emitted.node <> ''
        UNION ALL SELECT tuple_id, task, stored.node, stored.v, '' FROM l WHERE stored.node <> ''),
seen AS (SELECT a AS from_node, b AS to_node, count(DISTINCT tuple_id) AS tuples, count(DISTINCT task) AS tasks
         FROM sent JOIN got USING (tuple_id) WHERE w = v || tag GROUP BY 1, 2),
declared AS (SELECT from_node, to_node, max(to_parallelism) AS declared_tasks FROM topology_edges
             WHERE topology = 'exclamation' AND to_node IS NOT NULL GROUP BY 1, 2)
SELECT from_node, to_node, coalesce(tuples, 0) AS tuples, coalesce(tasks, 0) AS tasks, declared_tasks
FROM seen FULL JOIN declared USING (from_node, to_node)
"""
