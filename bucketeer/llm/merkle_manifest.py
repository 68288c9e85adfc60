"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Rows are leaves, grouped (by language, say) into one tree each; the groups' roots
are the leaves of a last tree, whose root stands for the whole dataset. Every two
neighbours hash to their parent; a node without neighbour hashes alone. A row's
proof is its path: the neighbours from the leaf up to the root. Who holds a row,
its path and the root can check the row without any other.

Trees are built in blocks of 2^BLOCK_LEVELS leaves. Paths come from pointer
jumping: nodes first hold the step to their parent; a self-join then joins each
path to the path of the node it ends at, which doubles its reach, until the leaves
reach the root. So a tree of n leaves takes log log n joins.

Null values count as `-`, so they differ from empty ones; a null group is a group
and comes first. Rows with equal keys are ordered by their digests, and repeated
rows get a leaf each. Texts of any length are hashed whole. An empty table has no
proofs. Other columns are carried along; `tree`, `place`, `leaves`, `path`,
`subroot` and `root` are reserved.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketeer.llm.common import join_groups, materialise, prepare_python
from bucketeer.operators.ordered import scan_sorted

#: Levels of a tree that one group of a job builds.
BLOCK_LEVELS = 10
#: A level of at most so many nodes is sent to all tasks; larger ones hold no node with a large share of the leaves.
BROADCAST_NODES = 10_000

STEP = "array<struct<left: boolean, digest: string>>"


def field(value: Column) -> Column:
    """A value as text that can't be mistaken for another: its byte count, `:` and itself, or `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of a row's values."""
    return F.sha2(F.concat(*[field(x) for x in values]), 256)


def prove(rows: DataFrame, groups: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows, whose column ``digest`` makes them leaves, with ``tree`` and ``path``; and each tree's subroot."""
    prepare_python(rows.sparkSession)
    tree = F.concat(F.lit(""), *[field(F.col(x)) for x in groups])
    placed = scan_sorted(rows, groups, [(x, False) for x in [*order, "digest"]], position="place")
    placed = materialise(placed.withColumn("tree", tree).withColumn("place", F.col("place") - 1), "merkle-leaves")
    trees = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves"), *[F.first(x).alias(x) for x in groups])
    largest, total = trees.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.coalesce(F.sum("leaves"), F.lit(0))).first()
    height = max(0, largest - 1).bit_length()

    nodes, subroots = build(join_groups(placed.select("tree", "place", "digest"), trees.select("tree", "leaves"),
                                        "tree", "leaves", total), height)
    proofs = extend(placed.withColumn("path", F.array().cast(STEP)).withColumn("level", F.lit(0)), nodes.where("level = 0"), 0)
    reach = 1
    while reach < height:
        proofs = extend(proofs, nodes.where(F.col("level") == reach), reach)
        farther = nodes.where(F.col("level") >= 2 * reach)
        nodes = materialise(extend(farther.where(F.col("level") % (2 * reach) == 0),
                                   farther.where(F.col("level") % (2 * reach) == reach), reach), "merkle-paths")
        reach *= 2
    return proofs.drop("level", "place"), trees.join(subroots, "tree")


def build(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Every node below a root with the step to its parent, and the roots."""

    def blocks(base: int):
        def run(block: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            digests, first = block.column("digest").to_pylist(), block.column("place")[0].as_py()
            level, left_in_tree = base, -(-block.column("leaves")[0].as_py() // (1 << base))
            rows = []
            while left_in_tree > 1 and level < base + BLOCK_LEVELS:
                for i in range(len(digests)):
                    beside = digests[i ^ 1] if i ^ 1 < len(digests) else None
                    rows.append((level, first + i, [{"left": i % 2 == 1, "digest": beside}], None))
                digests = [hashlib.sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
                level, first, left_in_tree = level + 1, first // 2, -(-left_in_tree // 2)
            rows.append((level, first, None, digests[0]))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.list_(pa.struct({"left": pa.bool_(), "digest": pa.string()})), pa.string()))]
            same = [pa.array([block.column(x)[0].as_py()] * len(rows), block.schema.field(x).type) for x in ("tree", "leaves")]
            return pa.table([*same, *columns, pa.array([left_in_tree == 1] * len(rows))],
                            ["tree", "leaves", "level", "place", "path", "digest", "whole"])
        return run

    made, base, tops = [], 0, leaves
    while True:
        built = materialise(tops.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).applyInArrow(
            blocks(base), f"tree string, leaves long, level int, place long, path {STEP}, digest string, whole boolean"), "merkle-nodes")
        made.append(built)
        base += BLOCK_LEVELS
        if base >= height:
            break
        tops = built.where("digest is not null and not whole").select("tree", "place", "digest", "leaves")
    every = made[0]
    for built in made[1:]:
        every = every.unionByName(built)
    return (every.where("digest is null").select("tree", "level", "place", "path"),
            every.where("digest is not null and whole").select("tree", F.col("digest").alias("subroot")))


def extend(rows: DataFrame, nodes: DataFrame, reach: int) -> DataFrame:
    """Rows whose paths reach so many levels up, with the paths of the nodes there added."""
    ahead = nodes.select(F.col("tree").alias("its_tree"), (F.col("level") - reach).alias("its_level"),
                         F.col("place").alias("its_place"), F.col("path").alias("ahead"))
    if reach and ahead.limit(BROADCAST_NODES + 1).count() <= BROADCAST_NODES:
        ahead = F.broadcast(ahead)
    met = (F.col("tree") == F.col("its_tree")) & (F.col("level") == F.col("its_level")) & (
        F.shiftright("place", reach) == F.col("its_place"))
    path = F.concat("path", F.coalesce("ahead", F.array().cast(STEP)))
    return rows.join(ahead, met, "left").withColumn("path", path).drop("its_tree", "its_level", "its_place", "ahead")


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """The rows with ``path`` (from the leaf to the root), ``subroot`` and ``root``."""
    proofs, trees = prove(rows, [group], [order])
    upper, top = prove(trees.withColumnRenamed("subroot", "digest").withColumnRenamed("tree", "below"), [], [group])
    root = top.first()
    upper = materialise(upper.select(F.col("below").alias("tree"), "leaves", F.col("digest").alias("subroot"),
                                     F.col("path").alias("upper_path")), "merkle-subroots")
    total = upper.agg(F.coalesce(F.sum("leaves"), F.lit(0))).first()[0]
    return join_groups(proofs, upper, "tree", "leaves", total).withColumn(
        "path", F.concat("path", "upper_path")).withColumn("root", F.lit(root and root.subroot)).drop("tree", "leaves", "upper_path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    def parent(below: Column, step: Column) -> Column:
        beside = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(beside, below)).otherwise(F.concat(below, beside)), 256)
    return F.aggregate(path, digest, parent)


def path_digest(path: Column) -> Column:
    """One SHA-256 over all digests of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: step["digest"]), ""), 256)
