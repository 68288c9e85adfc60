"""What the log lines of traced tuples say about their way through the standard graph.

Each line that names a tuple is reduced to marks: when its tuple passed a node, and
whether a saver stored or failed to store it. Marks are kept per tuple in one
aggregation with map-side combine, so a tuple with a third of all lines is one small
row per task, and copies of a line change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketeer.functions.tags import TAG_SEPARATOR
from bucketeer.operators.ordered import scan_sorted
from bucketeer.operators.routing import STANDARD_ROUTES, standard_graph
from bucketeer.operators.tuple_reports import distinct_tuples

EMITTING, STORED, FAILED = "Emitting: ", "stored row for ", "write failed for "
SAVERS = sorted({saver for *_, saver in STANDARD_ROUTES})
#: An emitting line's node and payload, and a storing line's node and value. The date after a payload holds no ", ".
EMITTED_TEXT = r"(?s)^Emitting: ([^ ]+) default \[(.*), .*\]\z"
STORED_TEXT = r"(?s)^stored row for ([^ ]+) value=\[(.*)\]\z"
MINUTE = 60_000_000


def route_nodes(source: str, stages: list[str], saver: str | None = None) -> list[str]:
    """The nodes of a route in order, with its saver if given."""
    return [source, *stages, *([saver] if saver else [])]


def owed_rows(tuples: DataFrame, trace: DataFrame, host: str) -> DataFrame:
    """The stored rows that the standard graph owed its traced tuples but no line shows as stored.

    With the columns of the stored rows come ``write_failed`` and ``last_node``, the
    last node of the route that emitted the tuple.
    """
    message = F.col("message")
    emitters = sorted({node for _, source, stages, _ in STANDARD_ROUTES for node in route_nodes(source, stages)})
    marks = trace.where("tuple_id is not null").groupBy("tuple_id").agg(
        *[F.bool_or(message.startswith(f"{STORED}{s} ")).alias(f"stored_{s}") for s in SAVERS],
        *[F.bool_or(message.startswith(f"{FAILED}{s}:")).alias(f"failed_{s}") for s in SAVERS],
        *[F.bool_or(message.startswith(f"{EMITTING}{n} ")).alias(f"emitted_{n}") for n in emitters])

    def of_saver(kind: str) -> Column:
        return F.coalesce(*[F.when(F.col("saverid") == s, F.col(f"{kind}_{s}")) for s in SAVERS])

    last_node = F.coalesce(*[
        F.when((F.col("route") == route) & F.col(f"emitted_{node}"), node)
        for route, source, stages, _ in STANDARD_ROUTES for node in reversed(route_nodes(source, stages))])
    owed = standard_graph(distinct_tuples(tuples), host)
    return owed.join(marks, owed.seq == marks.tuple_id).where(~of_saver("stored")).select(
        *owed.columns, of_saver("failed").alias("write_failed"), last_node.alias("last_node"))


def hop_delays(trace: DataFrame) -> DataFrame:
    """Every hop that a traced tuple was timed at both ends of: tuple_id, route, hop, from_node, to_node, started and delay (microseconds)."""
    start = F.when(F.col("message").startswith(EMITTING), len(EMITTING)).when(F.col("message").startswith(STORED), len(STORED))
    node = F.split(F.substring("message", start + 1, F.length("message")), " ", 2)[0]
    hops = [(route, hop, *ends) for route, source, stages, saver in STANDARD_ROUTES
            for hop, ends in enumerate(zip(route_nodes(source, stages), route_nodes(source, stages, saver)[1:]), 1)]
    nodes = sorted({n for *_, a, b in hops for n in (a, b)})
    timed = trace.where(F.col("tuple_id").isNotNull() & start.isNotNull()).select(
        "tuple_id", node.alias("node"), F.unix_micros("logged_at").alias("at"))
    passed = timed.groupBy("tuple_id").agg(*[F.min(F.when(F.col("node") == n, F.col("at"))).alias(n) for n in nodes])
    delays = F.array(*[F.struct(F.lit(r).alias("route"), F.lit(h).alias("hop"), F.lit(a).alias("from_node"),
                                F.lit(b).alias("to_node"), F.col(a).alias("started"), (F.col(b) - F.col(a)).alias("delay")) for r, h, a, b in hops])
    return passed.select("tuple_id", F.inline(delays)).where("delay is not null")


def stage_latency(trace: DataFrame) -> DataFrame:
    """Tuples and median, average and largest delay in seconds of every hop of the standard graph.

    The median is exact: delays are numbered in order within their hop, however many
    there are, and the middle ones are picked.
    """
    hop = ["route", "hop", "from_node", "to_node"]
    placed = scan_sorted(hop_delays(trace).select(*hop, "delay"), hop, [("delay", False)], position="place")
    totals = placed.groupBy(*hop).agg(F.count(F.lit(1)).alias("tuples"), (F.avg("delay") / 1e6).alias("avg_delay"),
                                      (F.max("delay") / 1e6).alias("max_delay"))
    middle = placed.join(F.broadcast(totals.select("route", "hop", "tuples")), ["route", "hop"]).where(
        "place in ((tuples + 1) div 2, tuples div 2 + 1)").groupBy("route", "hop").agg((F.avg("delay") / 1e6).alias("median_delay"))
    return totals.join(middle, ["route", "hop"]).select(*hop, "tuples", "median_delay", "avg_delay", "max_delay")


def stage_backlog(trace: DataFrame) -> DataFrame:
    """Per node and UTC minute, the most traced tuples that waited before it at once, and their average number.

    A tuple waits from its time at one node of a hop until its later time at the next.
    The beginnings and ends of waits are added up by instant, second and minute in turn,
    so no step sorts more rows than a second has microseconds, or a minute seconds, and
    the last one goes over minutes only.
    """
    hops = hop_delays(trace).where("delay > 0").groupBy("from_node", "to_node", "tuple_id").agg(
        F.first("started").alias("started"), F.first("delay").alias("delay"))  # routes share hops
    ends = F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("change")),
                   F.struct((F.col("started") + F.col("delay")).alias("at"), F.lit(-1).alias("change")))
    instants = hops.select(F.col("to_node").alias("node"), F.inline(ends)).groupBy("node", "at").agg(F.sum("change").alias("change"))

    def so_far(*group: str, order: str) -> Column:
        return F.sum("change").over(Window.partitionBy("node", *group).orderBy(order))

    minute = F.floor(F.col("at") / MINUTE)
    left = (minute + 1) * MINUTE - F.col("at")
    seconds = instants.withColumn("second", F.floor(F.col("at") / 1_000_000)).withColumn(
        "open", so_far("second", order="at")).groupBy("node", "second").agg(
        F.sum("change").alias("change"), F.max("open").alias("peak"), F.min("at").alias("at"),
        F.sum(F.col("change") * left).alias("waited"))
    minutes = seconds.withColumn("minute", minute).withColumn(
        "peak", F.col("peak") + so_far("minute", order="second") - F.col("change")).groupBy("node", "minute").agg(
        F.sum("change").alias("change"), F.max("peak").alias("peak"), F.min("at").alias("at"), F.sum("waited").alias("waited"))

    by_minute = Window.partitionBy("node").orderBy("minute")
    minutes = minutes.withColumns({"after": so_far(order="minute"), "next": F.lead("minute").over(by_minute)})
    before = F.col("after") - F.col("change")
    # Until a minute's first instant, as many wait as at the end of the minute before.
    peak = before + F.when(F.col("at") > F.col("minute") * MINUTE, F.greatest("peak", F.lit(0))).otherwise(F.col("peak"))
    own = minutes.select("node", "minute", peak.alias("peak_waiting"), ((before * MINUTE + F.col("waited")) / MINUTE).alias("avg_waiting"))
    between = minutes.where("after > 0 and next > minute + 1").select(
        "node", F.explode(F.sequence(F.col("minute") + 1, F.col("next") - 1)).alias("minute"),
        F.col("after").alias("peak_waiting"), F.col("after").cast("double").alias("avg_waiting"))
    return own.unionByName(between).where("peak_waiting > 0").select(
        "node", F.timestamp_micros(F.col("minute") * MINUTE).alias("clock_minute"), "peak_waiting", "avg_waiting")


def observed_edges(trace: DataFrame, edges: DataFrame, topology: str) -> DataFrame:
    """Edges that traced tuples passed or the topology declares, with the tuples and tasks seen and the tasks declared.

    A tuple passed from a to b if a emitted a payload for it and b stored it or emitted
    it with b's tag. Payloads are matched within their tuple, copies of a line once.
    """
    message = F.col("message")
    lines = trace.where("tuple_id is not null").select("tuple_id", "task", *[
        F.regexp_extract(message, text, i).alias(name)
        for text, names in ((EMITTED_TEXT, ("emitter", "emitted")), (STORED_TEXT, ("saver", "stored")))
        for i, name in enumerate(names, 1)])
    emitted = lines.where("emitter <> ''")
    sent = emitted.select("tuple_id", F.col("emitter").alias("from_node"), F.col("emitted").alias("payload")).distinct()
    tag = F.concat(F.lit(TAG_SEPARATOR), "emitter")
    received = emitted.where(F.endswith("emitted", tag)).select(
        "tuple_id", "task", F.col("emitter").alias("to_node"),
        F.substring("emitted", F.lit(1), F.length("emitted") - F.length(tag)).alias("payload"))
    received = received.unionByName(lines.where("saver <> ''").select(
        "tuple_id", "task", F.col("saver").alias("to_node"), F.col("stored").alias("payload"))).distinct()
    seen = sent.join(received, ["tuple_id", "payload"]).groupBy("from_node", "to_node").agg(
        F.count_distinct("tuple_id").alias("tuples"), F.count_distinct("task").alias("tasks"))
    declared = edges.where((F.col("topology") == topology) & F.col("to_node").isNotNull()).groupBy("from_node", "to_node").agg(
        F.max("to_parallelism").alias("declared_tasks"))
    return seen.join(declared, ["from_node", "to_node"], "full").select(
        "from_node", "to_node", *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("tuples", "tasks")], "declared_tasks")
