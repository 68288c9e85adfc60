"""Declared stream graphs (``topology_edges``): routes, checks, sizes and running them.

Routes are enumerated with iterative joins of the path frontier against the
edge list (one join per path length, bounded by the node count), keeping
every path simple. The path table grows with the graphs, not with the data,
and is broadcast into the tuple join only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketeer.functions.tags import TAG_SEPARATOR, payload_text


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges with a target; names compared exactly."""
    return edges.filter(F.col("to_node").isNotNull()).select("topology", "from_node", "to_node").distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct (topology, node) pairs named by edges with a target."""
    e = clean_edges(edges)
    return (e.select("topology", F.col("from_node").alias("node"))
            .union(e.select("topology", F.col("to_node").alias("node"))).distinct())


def sources_and_savers(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes without incoming edges (sources) and without outgoing edges (savers)."""
    e = clean_edges(edges)
    nodes = graph_nodes(edges)
    incoming = e.select("topology", F.col("to_node").alias("node")).distinct()
    outgoing = e.select("topology", F.col("from_node").alias("node")).distinct()
    sources = nodes.join(incoming, ["topology", "node"], "left_anti")
    savers = nodes.join(outgoing, ["topology", "node"], "left_anti")
    return sources, savers


def simple_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """All paths from the ``starts`` (topology, node) that never repeat a node and end at a saver.

    Each round extends the frontier by one edge; the frontier is checkpointed
    so the plan stays one join deep however long the paths get.
    """
    e = clean_edges(edges).select(F.col("topology").alias("e_topology"), F.col("from_node").alias("e_from"),
                                  F.col("to_node").alias("e_to")).checkpoint(eager=True)
    _, savers = sources_and_savers(edges)
    savers = savers.select(F.col("topology").alias("s_topology"), F.col("node").alias("s_node")).checkpoint(eager=True)
    frontier = starts.select("topology", F.array("node").alias("path"), F.col("node").alias("last"))
    found = []
    while True:
        found.append(frontier.join(savers, (F.col("topology") == F.col("s_topology"))
                                   & (F.col("last") == F.col("s_node"))).select("topology", "path"))
        step = (frontier.join(e, (F.col("topology") == F.col("e_topology")) & (F.col("last") == F.col("e_from")))
                .filter(~F.array_contains(F.col("path"), F.col("e_to")))
                .select("topology", F.concat(F.col("path"), F.array(F.col("e_to"))).alias("path"),
                        F.col("e_to").alias("last"))).checkpoint(eager=True)
        if step.isEmpty():
            break
        frontier = step
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct()


def route_catalog(edges: DataFrame) -> DataFrame:
    """Every simple source-to-saver path of each graph with its tag suffix."""
    sources, _ = sources_and_savers(edges)
    paths = simple_paths(edges, sources)
    inner = F.slice("path", 2, F.greatest(F.size("path") - 2, F.lit(0)))
    suffix = F.aggregate(inner, F.lit(""), lambda acc, x: F.concat(acc, F.lit(TAG_SEPARATOR), x))
    return paths.select(
        "topology", "path", F.element_at("path", 1).alias("source"), F.element_at("path", -1).alias("saverid"),
        (F.size("path") - 1).cast("int").alias("hops"), suffix.alias("tag_suffix"))


def rows_per_tuple(edges: DataFrame) -> DataFrame:
    """Paths and distinct savers reached from each source of each graph."""
    sources, _ = sources_and_savers(edges)
    routes = route_catalog(edges)
    per_source = routes.groupBy("topology", "source").agg(F.count(F.lit(1)).alias("rows_per_tuple"),
                                                         F.count_distinct("saverid").alias("savers"))
    return (sources.withColumnRenamed("node", "source").join(per_source, ["topology", "source"], "left")
            .select("topology", "source", F.coalesce("rows_per_tuple", F.lit(0)).cast("long").alias("rows_per_tuple"),
                    F.coalesce("savers", F.lit(0)).cast("long").alias("savers")))


def task_totals(edges: DataFrame) -> DataFrame:
    """Node, edge, source and saver counts and declared tasks per graph."""
    all_names = (edges.select("topology", F.col("from_node").alias("node"))
                 .union(edges.select("topology", F.col("to_node").alias("node"))).filter(F.col("node").isNotNull()))
    nodes = all_names.groupBy("topology").agg(F.count_distinct("node").alias("nodes"))
    e = clean_edges(edges).groupBy("topology").agg(F.count(F.lit(1)).alias("edges"))
    sources, savers = sources_and_savers(edges)
    s = sources.groupBy("topology").agg(F.count(F.lit(1)).alias("sources"))
    v = savers.groupBy("topology").agg(F.count(F.lit(1)).alias("savers"))
    tasks = (edges.filter(F.col("to_node").isNotNull()).groupBy("topology", "to_node")
             .agg(F.max("to_parallelism").alias("p")).groupBy("topology").agg(F.sum("p").alias("declared_tasks")))
    topologies = edges.select("topology").distinct()
    out = topologies
    for part in (nodes, e, s, v, tasks):
        out = out.join(part, "topology", "left")
    return out.select("topology", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("nodes", "edges", "sources", "savers", "declared_tasks")])


def reachability(edges: DataFrame) -> DataFrame:
    """Pairs (from, to) joined by a path of one or more edges, self-loops left out."""
    e = clean_edges(edges).filter(F.col("from_node") != F.col("to_node")).select(
        "topology", F.col("from_node").alias("a"), F.col("to_node").alias("b")).cache()
    reach = e
    while True:
        step = (reach.alias("r").join(e.alias("e"), (F.col("r.topology") == F.col("e.topology"))
                                      & (F.col("r.b") == F.col("e.a")))
                .select(F.col("r.topology").alias("topology"), F.col("r.a").alias("a"), F.col("e.b").alias("b")))
        grown = reach.union(step).distinct().checkpoint(eager=True)
        if grown.count() == reach.count():
            return grown
        reach = grown


def validate(edges: DataFrame) -> DataFrame:
    """Declaration problems per graph; a clean graph has no rows."""
    def problem(df: DataFrame, name: str, detail) -> DataFrame:
        return df.select("topology", F.lit(name).alias("problem"), detail.alias("detail"))

    dup = (edges.filter(F.col("to_node").isNotNull()).groupBy("topology", "from_node", "to_node")
           .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    null_target = edges.filter(F.col("to_node").isNull()).select("topology", "from_node")
    loops = edges.filter(F.col("from_node") == F.col("to_node")).select("topology", "from_node")
    cycles = reachability(edges).filter(F.col("a") == F.col("b")).select("topology", "a")
    names = (edges.select("topology", F.col("from_node").alias("node"))
             .union(edges.select("topology", F.col("to_node").alias("node")))
             .filter(F.col("node").isNotNull()).distinct()
             .withColumn("folded", F.lower(F.trim(F.col("node")))))
    clash_keys = names.groupBy("topology", "folded").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    clashes = names.join(clash_keys, ["topology", "folded"]).select("topology", "node")
    conflict = (edges.filter(F.col("to_node").isNotNull()).groupBy("topology", "to_node")
                .agg(F.count_distinct("to_parallelism").alias("n")).filter(F.col("n") > 1))
    parts = [
        problem(dup, "duplicate_edge", F.concat(F.col("from_node"), F.lit("->"), F.col("to_node"))),
        problem(null_target, "null_target", F.col("from_node")),
        problem(loops, "self_loop", F.col("from_node")),
        problem(cycles, "in_cycle", F.col("a")),
        problem(clashes, "name_clash", F.col("node")),
        problem(conflict, "parallelism_conflict", F.col("to_node")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def apply_topology(edges: DataFrame, tuples: DataFrame, topology: str) -> DataFrame:
    """One tagged row per distinct tuple and path from the node named as its source to a saver."""
    graph = edges.filter(F.col("topology") == topology)
    starts = graph_nodes(graph)
    paths = simple_paths(graph, starts).filter(F.size("path") >= 2)
    inner = F.slice("path", 2, F.greatest(F.size("path") - 2, F.lit(0)))
    suffix = F.aggregate(inner, F.lit(""), lambda acc, x: F.concat(acc, F.lit(TAG_SEPARATOR), x))
    catalog = paths.select(F.element_at("path", 1).alias("source"), "path",
                           F.element_at("path", -1).alias("saverid"), suffix.alias("suffix"))
    distinct = tuples.groupBy("tuple_id").agg(F.first("source").alias("source"), F.first("word").alias("word"))
    joined = distinct.join(catalog, "source")
    return joined.select(F.lit(topology).alias("topology"), F.col("tuple_id").alias("seq"), "path", "saverid",
                         F.concat(payload_text(F.col("word")), F.col("suffix")).alias("value"))
