"""Jobs over declared stream graphs, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketeer.operators import topology
from bucketeer.sources.tables import emitted_tuples, topology_edges

_GRAPH_CTE = """
WITH RECURSIVE e AS (SELECT DISTINCT topology, from_node, to_node FROM topology_edges WHERE to_node IS NOT NULL),
nodes AS (SELECT topology, from_node AS node FROM e UNION SELECT topology, to_node FROM e),
sources AS (SELECT * FROM nodes n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.topology = n.topology AND e.to_node = n.node)),
savers AS (SELECT * FROM nodes n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.topology = n.topology AND e.from_node = n.node)),
walk(topology, path, last) AS (
  SELECT topology, [node], node FROM sources
  UNION ALL
  SELECT w.topology, list_append(w.path, e.to_node), e.to_node FROM walk w JOIN e
    ON w.topology = e.topology AND w.last = e.from_node WHERE NOT list_contains(w.path, e.to_node)
),
paths AS (SELECT DISTINCT w.topology, w.path FROM walk w JOIN savers s ON w.topology = s.topology AND w.last = s.node)
"""


def route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-to-saver route of each declared graph, with its tag suffix."""
    return topology.route_catalog(topology_edges(spark, tables_dir))


ROUTE_CATALOG_SQL = _GRAPH_CTE + """
SELECT topology, path, path[1] AS source, path[-1] AS saverid, (len(path) - 1)::INT AS hops,
       array_to_string(list_transform(path[2:-2], lambda x: '!! ' || x), '') AS tag_suffix
FROM paths
"""


def topology_rows_per_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and savers reached per source tuple in each declared graph."""
    return topology.rows_per_tuple(topology_edges(spark, tables_dir))


TOPOLOGY_ROWS_PER_TUPLE_SQL = _GRAPH_CTE + """
SELECT s.topology, s.node AS source, count(p.path) AS rows_per_tuple, count(DISTINCT p.path[-1]) AS savers
FROM sources s LEFT JOIN paths p ON s.topology = p.topology AND s.node = p.path[1]
GROUP BY s.topology, s.node
"""


def topology_task_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each declared graph and the parallel tasks it asks for."""
    return topology.task_totals(topology_edges(spark, tables_dir))


TOPOLOGY_TASK_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT topology, from_node, to_node FROM topology_edges WHERE to_node IS NOT NULL),
nodes AS (SELECT topology, from_node AS node FROM e UNION SELECT topology, to_node FROM e),
t AS (SELECT DISTINCT topology FROM topology_edges),
n AS (SELECT topology, count(DISTINCT node) AS nodes FROM (SELECT topology, from_node AS node FROM topology_edges
      UNION ALL SELECT topology, to_node FROM topology_edges) WHERE node IS NOT NULL GROUP BY 1),
ec AS (SELECT topology, count(*) AS edges FROM e GROUP BY 1),
so AS (SELECT topology, count(*) AS sources FROM nodes x WHERE NOT EXISTS
       (SELECT 1 FROM e WHERE e.topology = x.topology AND e.to_node = x.node) GROUP BY 1),
sv AS (SELECT topology, count(*) AS savers FROM nodes x WHERE NOT EXISTS
       (SELECT 1 FROM e WHERE e.topology = x.topology AND e.from_node = x.node) GROUP BY 1),
p AS (SELECT topology, sum(mp) AS declared_tasks FROM (SELECT topology, to_node, max(to_parallelism) AS mp
      FROM topology_edges WHERE to_node IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT t.topology, coalesce(nodes, 0)::BIGINT AS nodes, coalesce(edges, 0)::BIGINT AS edges,
       coalesce(sources, 0)::BIGINT AS sources, coalesce(savers, 0)::BIGINT AS savers,
       coalesce(declared_tasks, 0)::BIGINT AS declared_tasks
FROM t LEFT JOIN n USING (topology) LEFT JOIN ec USING (topology) LEFT JOIN so USING (topology)
LEFT JOIN sv USING (topology) LEFT JOIN p USING (topology)
"""


def topology_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration problems of each graph: repeats, missing targets, loops, cycles, name clashes, parallelism."""
    return topology.validate(topology_edges(spark, tables_dir))


TOPOLOGY_VALIDATION_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT topology, from_node AS a, to_node AS b FROM topology_edges
                     WHERE to_node IS NOT NULL AND from_node <> to_node),
reach(topology, a, b) AS (SELECT topology, a, b FROM e UNION SELECT r.topology, r.a, e.b FROM reach r JOIN e
                          ON r.topology = e.topology AND r.b = e.a),
names AS (SELECT DISTINCT topology, node, lower(trim(node)) AS folded FROM (SELECT topology, from_node AS node
          FROM topology_edges UNION ALL SELECT topology, to_node FROM topology_edges) WHERE node IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT topology, 'duplicate_edge' AS problem, from_node || '->' || to_node AS detail FROM topology_edges
    WHERE to_node IS NOT NULL GROUP BY topology, from_node, to_node HAVING count(*) > 1
  UNION ALL SELECT topology, 'null_target', from_node FROM topology_edges WHERE to_node IS NULL
  UNION ALL SELECT topology, 'self_loop', from_node FROM topology_edges WHERE from_node = to_node
  UNION ALL SELECT topology, 'in_cycle', a FROM reach WHERE a = b
  UNION ALL SELECT n.topology, 'name_clash', n.node FROM names n JOIN (SELECT topology, folded FROM names
    GROUP BY ALL HAVING count(*) > 1) c ON n.topology = c.topology AND n.folded = c.folded
  UNION ALL SELECT topology, 'parallelism_conflict', to_node FROM topology_edges WHERE to_node IS NOT NULL
    GROUP BY topology, to_node HAVING count(DISTINCT to_parallelism) > 1
)
"""


def topology_apply(spark: SparkSession, tables_dir: str, name: str = "exclamation") -> DataFrame:
    """A declared graph run over the landed tuples: one tagged row per tuple and path to a saver."""
    return topology.apply_topology(topology_edges(spark, tables_dir), emitted_tuples(spark, tables_dir), name)


TOPOLOGY_APPLY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT topology, from_node, to_node FROM topology_edges
                     WHERE to_node IS NOT NULL AND topology = 'exclamation'),
nodes AS (SELECT topology, from_node AS node FROM e UNION SELECT topology, to_node FROM e),
savers AS (SELECT * FROM nodes n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.from_node = n.node)),
walk(topology, path, last) AS (
  SELECT topology, [node], node FROM nodes
  UNION ALL
  SELECT w.topology, list_append(w.path, e.to_node), e.to_node FROM walk w JOIN e
    ON w.last = e.from_node WHERE NOT list_contains(w.path, e.to_node)
),
paths AS (SELECT DISTINCT w.path FROM walk w JOIN savers s ON w.last = s.node WHERE len(w.path) >= 2),
t AS (SELECT tuple_id, any_value(source) AS source, any_value(word) AS word FROM emitted_tuples GROUP BY tuple_id)
SELECT 'exclamation' AS topology, t.tuple_id AS seq, p.path, p.path[-1] AS saverid,
       coalesce(t.word, 'null') || array_to_string(list_transform(p.path[2:-2], lambda x: '!! ' || x), '')
         AS value
FROM t JOIN paths p ON t.source = p.path[1]
"""
