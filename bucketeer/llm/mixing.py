"""Mixing a corpus from its sources by weight, through pivotal dependent rounding.

Every source is to give its share of the words. A source's target divided by its
size says how often the mix takes each of its documents; the whole part of that number is
certain, and what is left is a chance. Drawing documents independently would miss the
target, so two of them meet, and words move from one to the other, in a random
direction that is fair to both, until one is in or out for certain. The other goes on.
The words that a source is expected to give never change, so it misses its target by
part of one document. To make that a small one, each document first meets all smaller
ones of its block together.

Each block of BLOCK_ROWS leaves at most one document open, and these meet in the next
round, so a source of any size ends after a few rounds and no task holds more than a
block. Draws depend on the seed and the rows only, not on partitions, so reruns give
the same mix.

A null text has no words; documents without words are never taken. A null source is
a source, and comes last. Repeated rows are drawn one by one. An empty table gives an
empty mix. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bucketeer.llm.common import join_groups, materialise, prepare_python, table, text_bytes
from bucketeer.llm.shingles import IN_WORD
from bucketeer.operators.ordered import scan_sorted

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: The mix takes a document at most so often.
MOST_COPIES = 3
#: Documents that one block settles.
BLOCK_ROWS = 10_000


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """The number of words between ASCII white space."""
    def words(raw: bytes) -> int:
        inside = IN_WORD[np.frombuffer(raw, np.uint8)]
        return int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum())
    return pa.array([words(x) for x in text_bytes(text)], pa.int64())


def source_targets(sized: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """key, documents, source_size and target of every source of ``sized`` (key, source, size).

    The targets add up to all words and follow the weights, but stop at
    ``most_copies`` times the source's size; the others share what that leaves.
    """
    sources = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                       F.count(F.lit(1)).alias("documents"))
    ordered = scan_sorted(sources.withColumn("missing", F.col("source").isNull()), [], [("missing", False), ("source", False)],
                          position="place")
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ordered = materialise(ordered.select("key", "documents", "source_size", weight.alias("weight"),
                                         (F.col("source_size") * most_copies).cast("double").alias("most")), "mix-sources")
    share, full = 0.0, -1
    while True:
        stopped = F.col("most") <= F.col("weight") * share
        now = ordered.agg(F.count_if(stopped).alias("full"), F.sum("source_size").alias("words"),
                          F.sum(F.when(stopped, F.col("most")).otherwise(0)).alias("given"),
                          F.sum(F.when(~stopped, F.col("weight"))).alias("weight")).first()
        if now.full == full or now.weight is None:
            return ordered.select("key", "documents", "source_size", F.least("most", F.col("weight") * share).alias("target"))
        share, full = (now.words - now.given) / now.weight, now.full


def meet(size: float, chance: float, other_size: float, other_chance: float, draw: float) -> tuple[float, float]:
    """The chances of two documents after words have moved between them until one is 0 or 1."""
    out, into = chance * size, (1 - chance) * size
    own, room = other_chance * other_size, (1 - other_chance) * other_size
    gain, loss = min(into, own), min(out, room)
    if draw * (gain + loss) < loss:
        return (1.0 if into <= own else chance + gain / size), (0.0 if own <= into else other_chance - gain / other_size)
    return (0.0 if out <= room else chance - loss / size), (1.0 if room <= out else other_chance + loss / other_size)


def settle_block(sizes: Sequence[int], chance: float, draws: Sequence[float]) -> list[float]:
    """Chances of documents that start with the same one, largest first: 0 or 1, but for one at most.

    Each document meets all smaller ones together. They share a chance, so what
    they give or get changes it for all alike.
    """
    chances, rest = [], sum(sizes)
    for size, draw in zip(sizes, draws):
        rest -= size
        if 0 < chance < 1 and rest:
            own, chance = meet(size, chance, rest, chance, draw)
            chances.append(own)
        else:
            chances.append(chance)
    return chances


def settle_pairs(sizes: Sequence[int], chances: Sequence[float], draws: Sequence[float]) -> list[float]:
    """Chances of documents that meet one after another: 0 or 1, but for one at most."""
    chances, held = list(chances), 0
    for i in range(1, len(sizes)):
        chances[held], chances[i] = meet(sizes[held], chances[held], sizes[i], chances[i], draws[i])
        if not 0 < chances[held] < 1:
            held = i
    return chances


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and copies (how often the mix takes it) of every document."""
    prepare_python(documents.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = materialise(documents.select("doc_id", "source", key.alias("key"), word_count("text").alias("size")), "mix-sizes")
    targets = materialise(source_targets(sized, weights, most_copies), "mix-targets")
    placed = scan_sorted(sized, ["key"], [("doc_id", False), ("size", False)], position="place")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shared = join_groups(placed, targets, "key", "documents", sized.count()).withColumn("exact", copies).select(
        "doc_id", "source", "key", "place", "size", "source_size", "target", "documents",
        F.floor("exact").alias("whole"), (F.col("exact") - F.floor("exact")).alias("chance"))

    def settle(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("place", "ascending")])
        sizes, chances = block.column("size").to_pylist(), block.column("chance").to_pylist()
        first = [seed, zlib.crc32(block.column("key")[0].as_py().encode()), block.column("place")[0].as_py(), len(block)]
        draws = np.random.default_rng(first).random(len(block)).tolist()
        equal = min(chances) == max(chances)
        chances = settle_block(sizes, chances[0], draws) if equal else settle_pairs(sizes, chances, draws)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    rows, mixed, width = materialise(shared, "mix-chances"), None, BLOCK_ROWS
    largest = targets.agg(F.coalesce(F.max("documents"), F.lit(0))).first()[0]
    while True:
        certain = rows.where(~undecided)
        mixed = certain if mixed is None else mixed.unionByName(certain)
        if width >= largest * BLOCK_ROWS:
            # One document of each source at most is still open: it goes to the nearer side.
            return mixed.unionByName(rows.where(undecided)).select(
                "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("long").alias("copies"))
        block = F.floor((F.col("place") - 1) / width).alias("block")
        rows = materialise(rows.where(undecided).groupBy("key", block).applyInArrow(settle, rows.schema), "mix-chances")
        width *= BLOCK_ROWS


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return mix(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
