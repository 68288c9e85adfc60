"""Stand-in traffic for load tests: many times the recorded tuples, with their real payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketeer.functions.draws import seeded_hash
from bucketeer.functions.timetext import bucket_text
from bucketeer.operators.ordered import scan_sorted
from bucketeer.operators.tuple_reports import distinct_tuples

SOURCES = ["word", "sentence"]
#: A source task emits at most one tuple every 100 milliseconds.
TASK_ROWS_PER_MINUTE = 600
MINUTE = 60_000_000


def multiplied_traffic(tuples: DataFrame, factor: int = 10, seed: int = 42) -> DataFrame:
    """``factor`` times the tuples that each source emitted in each UTC minute, evenly spread over the minute.

    Payloads are drawn with replacement from the source's recorded tuples. A source has
    as many tasks as its busiest minute needs at their normal pace, and each task counts
    its own tuples. All draws depend on the seed and the row's place alone, so a rerun or
    another partitioning gives the same rows.
    """
    recorded = distinct_tuples(tuples.where(F.col("source").isin(SOURCES) & F.col("emitted_at").isNotNull())).select(
        "tuple_id", "source", "word", F.floor(F.unix_micros("emitted_at") / MINUTE).alias("minute"))
    numbered = scan_sorted(recorded, ["source"], [("tuple_id", False)], position="place")

    rows = F.col("rows")
    minutes = recorded.groupBy("source", "minute").agg((F.count(F.lit(1)) * factor).alias("rows"))
    minutes = minutes.withColumn("first_row", F.sum("rows").over(Window.partitionBy("source").orderBy("minute")) - rows)
    # One row for each task and minute; no task has more than TASK_ROWS_PER_MINUTE tuples in it.
    shifts = minutes.withColumn("task", F.explode(F.sequence(F.lit(0), F.ceil(rows / TASK_ROWS_PER_MINUTE).cast("int") - 1)))
    before = F.col("task").cast("long") * TASK_ROWS_PER_MINUTE
    shifts = shifts.withColumns({"first_row": F.col("first_row") + before, "rows": F.least(rows - before, F.lit(TASK_ROWS_PER_MINUTE))})
    shifts = shifts.withColumn("first_seq", F.sum("rows").over(Window.partitionBy("source", "task").orderBy("minute")) - rows)
    drawn = shifts.repartition("source", "task", "minute").withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), rows - 1)))

    totals = recorded.groupBy("source").agg(F.count(F.lit(1)).alias("recorded"))
    number = F.col("first_row") + F.col("i")
    drawn = drawn.join(F.broadcast(totals), "source").select(
        (number * len(SOURCES) + (F.col("source") == SOURCES[1]).cast("int")).alias("tuple_id"), "source", "task",
        (F.col("first_seq") + F.col("i")).alias("seq"),
        F.timestamp_micros(F.col("minute") * MINUTE + F.floor(F.col("i") * MINUTE / rows)).alias("emitted_at"),
        (F.pmod(seeded_hash(seed, F.col("source"), number), F.col("recorded")) + 1).alias("place"))
    return drawn.join(numbered.select("source", "place", "word"), ["source", "place"]).select(
        "tuple_id", "source", "task", "seq", "word", bucket_text(F.col("emitted_at")).alias("date"), "emitted_at")
