"""Per-row stages of a tag-and-store graph, as column expressions.

A tagging stage appends ``!! <stage>`` to the payload and restamps the tuple
with its own clock; a saver shapes the tuple into the stored row. All of them
are projections, so a chain of stages collapses into one projection with no
shuffle, and each works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketeer.functions.draws import seeded_choice
from bucketeer.functions.tags import payload_text, tagged
from bucketeer.functions.timetext import bucket_text
from bucketeer.functions.timeuuid import time_uuid

# The letter source's vocabulary.
LETTERS = ["A", "B", "C", "D"]

# The sentence source's vocabulary; sentences are emitted whole.
SENTENCES = [
    "the cow jumped over the moon",
    "an apple a day keeps the doctor away",
    "four score and seven years ago",
    "snow white and the seven dwarfs",
    "i am at two with nature",
]

MISSING_TIME = "no time"


def exclaim(df: DataFrame, stage: str, word_col: str = "word") -> DataFrame:
    """Append ``!! <stage>`` to the payload; a missing payload becomes the text ``null`` first."""
    return df.withColumn(word_col, tagged(F.col(word_col), stage))


def restamp(df: DataFrame, clock: Column, zone: str = "UTC") -> DataFrame:
    """Replace the tuple's time with the stage's clock; the incoming ``date`` is never read."""
    return df.withColumn("ts", clock).withColumn("date", bucket_text(F.col("ts"), zone))


def default_missing_time(date: Column) -> Column:
    """The stage time text, or ``no time`` when it is missing; an empty text stays empty."""
    return F.coalesce(date, F.lit(MISSING_TIME))


def local_host() -> Column:
    """The executing worker's ``hostname/address``, or the empty string when the lookup fails."""
    return F.coalesce(F.try_reflect(F.lit("java.net.InetAddress"), F.lit("getLocalHost")), F.lit(""))


def provenance(df: DataFrame, saver: str, host: str | None = None) -> DataFrame:
    """Record the writing saver and machine on every row."""
    host_col = F.lit(host) if host is not None else local_host()
    return df.withColumn("saverid", F.lit(saver)).withColumn("host", host_col)


def saver_row(df: DataFrame, saver: str, saved_at: Column, route: Column, seq: Column,
              host: str | None = None, zone: str = "UTC") -> DataFrame:
    """Shape tagged tuples (``word``, ``date``) into the stored row plus ``saved_at``.

    ``minute`` is the save instant's one-second bucket text, ``processtime``
    the last stage's time text or ``no time``, and ``interaction_time`` a
    version-1 UUID of the save instant, unique per ``(saved_at, route, seq)``.
    """
    host_col = F.lit(host) if host is not None else local_host()
    return df.select(
        "*",
        saved_at.alias("saved_at"),
    ).select(
        *[c for c in df.columns if c not in ("minute", "processtime", "interaction_time", "value", "saverid", "host",
                                             "saved_at")],
        "saved_at",
        bucket_text(F.col("saved_at"), zone).alias("minute"),
        default_missing_time(F.col("date")).alias("processtime"),
        time_uuid(F.col("saved_at"), route, seq).alias("interaction_time"),
        payload_text(F.col("word")).alias("value"),
        F.lit(saver).alias("saverid"),
        host_col.alias("host"),
    )


def stand_in_source(tuples: DataFrame, source: str, vocabulary: list[str], seed: int) -> DataFrame:
    """Replace landed payloads of one source with seeded uniform draws from ``vocabulary``.

    Copies of a tuple count once; the draw depends only on the seed and the
    tuple id, so it does not change with partitioning or retries.
    """
    rows = tuples.filter(F.col("source") == source).groupBy("tuple_id").agg(F.first("emitted_at").alias("emitted_at"))
    return rows.select(
        "tuple_id",
        seeded_choice(seed, vocabulary, F.lit(source), F.col("tuple_id")).alias("word"),
        bucket_text(F.col("emitted_at"), "UTC").alias("date"),
        F.col("emitted_at").alias("ts"),
    )


def letter_source(tuples: DataFrame, seed: int = 42) -> DataFrame:
    """The stand-in letter source over landed word tuples."""
    return stand_in_source(tuples, "word", LETTERS, seed)


def sentence_source(tuples: DataFrame, seed: int = 42) -> DataFrame:
    """The stand-in sentence source over landed sentence tuples."""
    return stand_in_source(tuples, "sentence", SENTENCES, seed)
