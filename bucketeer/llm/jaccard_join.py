"""Near-duplicate texts by n-gram Jaccard similarity, as an exact T-occurrence search.

A document is its set of distinct word shingles; two documents link when the
intersection holds at least THRESHOLD of the union. Copies of one set are
searched once. Links between different sets are found in three steps:

1. *Which sets can have a partner at all.* A partner shares at least THRESHOLD of
   a set's shingles, so a set with more unique shingles than that leaves drops
   out. All shingles are counted, in packed blocks split by hash range.
2. *Which sets have to meet.* Of the remaining sets, partners share one of their
   rarest shingles. Sets connected by such shingles form neighbourhoods, which
   are dealt to tasks; one too large for a task is dealt in parts, every two of
   which meet in one task.
3. *T-occurrence search.* Each task builds inverted lists and, for every set,
   merges its short lists, probes the long ones (DivideSkip),
   and keeps sets reaching the required overlap. Within a group of near copies it
   reports links that connect the group, not all of its pairs.

Null and blank texts have no shingles and link with nothing. Repeated rows and
repeated doc_ids each get their row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.common import (
    frees_memory, in_filter, join_groups, key_filter, materialise, prepare_python, table, text_bytes,
)
from bucketeer.llm.components import connected_components
from bucketeer.llm.shingles import set_key, shingle_set

#: Documents link from this share of common shingles on, in hundredths.
THRESHOLD = 80
#: Shingles that a task searches at once.
TASK_SHINGLES = 400_000
#: Shingles gathered before a task hands them on in packed blocks.
BLOCK_SHINGLES = 250_000
#: Steps of rarity: in how many candidate sets a shingle occurs at least.
RARITY = (2, 4, 12, 50)
#: Inverted lists that hold more than one in so many of a task's sets are also kept as flags.
DENSE_SHARE = 8
#: Shingles per hash range when counting them.
RANGE_SHINGLES = 1 << 20


def describe_sets(documents: DataFrame) -> DataFrame:
    """Write doc_id, row_key (hash of doc_id and text), n_shingles and set_key of every document."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([set_key(x) for x in sets], pa.int64())], ["doc_id", "row_key", "n_shingles", "set_key"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return materialise(documents.select("doc_id", F.xxhash64("doc_id", "text"), "text").mapInArrow(
        run, f"doc_id {doc_id}, row_key long, n_shingles long, set_key long"), "shingle-sets")


def repeated_shingles(documents: DataFrame, total: int) -> DataFrame:
    """set_key and how many of its shingles other sets have too, where there are any; ``total`` counts all shingles."""
    ranges = max(8, total // RANGE_SHINGLES)

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.fromiter(sets, np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets.values()])
        shingles = np.concatenate(list(sets.values()))
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        # What two sets of the block share is settled here and handed on once, however many have it.
        starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        shared = np.repeat(np.diff(starts, append=len(shingles)) > 1, np.diff(starts, append=len(shingles)))
        first = np.zeros(len(shingles), bool)
        first[starts] = True
        in_range = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        present, begins = np.unique(in_range, return_index=True)
        rows = []
        for r, begin, end in zip(present, begins, [*begins[1:], len(shingles)]):
            part = slice(begin, end)
            here, common = owner[part], shared[part]
            prints = shingles[part].astype(np.uint32)
            own = np.unique(here)
            settled = np.bincount(here[common], minlength=len(keys))[own]
            by_owner = np.argsort(here[~common], kind="stable")
            rows.append((r, keys[own].tobytes(), settled.astype(np.uint32).tobytes(),
                         np.bincount(here[~common], minlength=len(keys))[own].astype(np.uint32).tobytes(),
                         prints[~common][by_owner].tobytes(), prints[common & first[part]].tobytes()))
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32())] + [pa.array(x, pa.binary()) for x in columns[1:]],
            ["range", "keys", "settled", "counts", "prints", "known"])

    @frees_memory
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                shingles = shingle_set(text)
                key = set_key(shingles)
                if len(shingles) and key not in sets:
                    sets[key] = shingles
                    held += len(shingles)
                if held >= BLOCK_SHINGLES:
                    yield pack(sets)
                    sets, held = {}, 0
        if sets:
            yield pack(sets)

    @frees_memory
    def count(group: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x, kind) for x in group.column(name).to_pylist()])

        keys, settled, counts = joined("keys", np.int64), joined("settled", np.uint32), joined("counts", np.uint32)
        kept = np.zeros(len(keys), bool)
        kept[np.unique(keys, return_index=True)[1]] = True  # copies in other blocks don't count again
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
        mine = kept[owner]
        prints, owner = joined("prints", np.uint32)[mine], owner[mine]
        known = np.unique(joined("known", np.uint32))
        order = np.argsort(prints)
        prints, owner = prints[order], owner[order]
        same = np.diff(prints) == 0
        repeated = np.zeros(len(prints), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        if len(known):
            repeated |= known[np.minimum(np.searchsorted(known, prints), len(known) - 1)] == prints
        total = settled + np.bincount(owner[repeated], minlength=len(keys))
        some = np.flatnonzero(kept & (total > 0))
        some = some[np.argsort(keys[some] % ranges, kind="stable")]
        parts, starts = np.unique(keys[some] % ranges, return_index=True)
        pieces = np.split(some, starts[1:]) if len(some) else []
        return pa.table({"part": pa.array(parts, pa.int64()), "keys": pa.array([keys[x].tobytes() for x in pieces], pa.binary()),
                         "repeated": pa.array([total[x].astype(np.int64).tobytes() for x in pieces], pa.binary())})

    @frees_memory
    def add(group: pa.Table) -> pa.Table:
        keys, repeated = (np.concatenate([np.frombuffer(x, np.int64) for x in group.column(name).to_pylist()]) for name in ("keys", "repeated"))
        own, place = np.unique(keys, return_inverse=True)
        return pa.table({"set_key": own, "repeated": np.bincount(place, repeated).astype(np.int64)})

    return documents.select("text").mapInArrow(
        blocks, "range int, keys binary, settled binary, counts binary, prints binary, known binary",
    ).groupBy("range").applyInArrow(count, "part long, keys binary, repeated binary").groupBy("part").applyInArrow(
        add, "set_key long, repeated long")


def candidate_sets(documents: DataFrame, described: DataFrame) -> DataFrame:
    """Write set_key and shingles (packed) of each distinct set that may have a partner."""
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))
    total = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    wanted = materialise(sets.join(repeated_shingles(documents, total), "set_key").where(F.col("repeated") * 100 >= F.col("n_shingles") * THRESHOLD)
                         .select("row_key"), "candidate-rows")
    rows = key_filter(wanted, wanted.count())

    @F.arrow_udf("boolean")
    def may_be_wanted(key: pa.Array) -> pa.Array:
        return pa.array(in_filter(key.to_numpy(zero_copy_only=False), rows.value))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text) for text in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(x) for x in found], pa.int64()),
                                              pa.array([x.tobytes() for x in found], pa.binary())],
                                             ["set_key", "shingles"])

    # Only texts that pass the filter are moved for the exact join.
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").where(may_be_wanted("row_key"))
    chosen = texts.join(wanted, "row_key", "left_semi").dropDuplicates(["row_key"]).select("text")
    return materialise(chosen.mapInArrow(run, "set_key long, shingles binary"), "candidate-sets")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """set_key and component: sets that share one of their rarest shingles are in one component."""

    @frees_memory
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(packed, np.int64))], ["shingle"])

    counts = materialise(sets.select("shingles").mapInArrow(unpack, "shingle long").groupBy("shingle").count()
                         .where(F.col("count") >= RARITY[0]), "shingle-counts")
    steps = []
    for least in RARITY:
        common = counts.where(F.col("count") >= least).select("shingle")
        steps.append(key_filter(common, common.count()))

    @frees_memory
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = np.frombuffer(packed, np.int64)
                needed = len(shingles) - -(-len(shingles) * THRESHOLD // 100) + 1
                order = np.argsort(sum(in_filter(shingles, x.value).astype(int) for x in steps), kind="stable")[:needed]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(needed, key)), pa.array(shingles[order])],
                                                 ["set_key", "shingle"])

    postings = sets.select("set_key", "shingles").mapInArrow(rarest, "set_key long, shingle long")
    heads = postings.groupBy("shingle").agg(F.min("set_key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(postings.join(heads, "shingle").select(F.col("set_key").alias("a"), F.col("head").alias("b")))


def search_links(sets: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links (a, b) between sets of one neighbourhood that connect all sets which links connect."""
    sized = materialise(sets.join(neighbours, sets.set_key == neighbours.node).select(
        "set_key", "component", "shingles", (F.length("shingles") / 8).alias("n")), "neighbourhood-sets")
    load = sized.groupBy("component").agg(F.sum("n").alias("load"))
    total = load.agg(F.sum("load")).first()[0] or 0
    bins = math.ceil(total / TASK_SHINGLES) + 1
    parts = load.withColumn("parts", F.ceil(F.col("load") * 2 / F.lit(TASK_SHINGLES)).cast("int"))
    one = sized.join(parts.where("parts <= 2"), "component").select(
        F.concat_ws("-", F.lit("bin"), F.pmod(F.xxhash64("component"), F.lit(bins))).alias("task"), "set_key", "shingles")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    many = sized.join(parts.where("parts > 2"), "component").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> other").select(
        F.concat_ws("-", "component", F.least("part", "other"), F.greatest("part", "other")).alias("task"),
        "set_key", "shingles")

    @frees_memory
    def search(group: pa.Table) -> pa.Table:
        keys = group.column("set_key").to_numpy()
        links = divide_skip([np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()])
        a, b = (np.array(x, np.int64) for x in (zip(*links) if links else ((), ())))
        return pa.table({"a": keys[a], "b": keys[b]})

    return one.unionByName(many).groupBy("task").applyInArrow(search, "a long, b long")


def divide_skip(sets: list[np.ndarray], threshold: int = THRESHOLD) -> list[tuple[int, int]]:
    """Positions of linked sets, enough of them to connect all sets that links connect.

    Sets are taken from the smallest on, each searched among those before it. Its
    shingles' inverted lists are divided by length: the short ones are merged and
    counted; sets found often enough there are looked up in the long lists, all at
    once: by binary search, or in a row of flags for lists that hold a large share
    of the sets. One link is kept to each group that the set connects to.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    by_shingle = np.argsort(shingle, kind="stable")  # the inverted lists one after another, each by set
    lists, count = owner[by_shingle], np.bincount(shingle)
    list_start = np.cumsum(count) - count
    entries = shingle[by_shingle] * len(sets) + lists
    set_start = np.cumsum(size) - size
    # Flags take at most DENSE_SHARE bytes per entry of the lists.
    dense = count * DENSE_SHARE > len(sets)
    row = np.cumsum(dense) - 1
    flags = np.zeros((int(dense.sum()), len(sets)), np.uint8)
    flags[row[shingle[dense[shingle]]], owner[dense[shingle]]] = 1
    group = np.arange(len(sets))

    links = []
    for x in range(len(sets)):
        mine = shingle[set_start[x]:set_start[x] + size[x]]
        mine = mine[count[mine] > 1]
        least = -(-size[x] * threshold // 100)  # overlap with a set of the smallest size that can link
        if len(mine) < least:
            continue
        mine = mine[np.argsort(count[mine], kind="stable")]
        longest = int(count[mine[-1]])
        n_long = min(least - 1, int(least / (0.01 * math.log2(longest) + 1)))
        short, long = mine[:len(mine) - n_long], mine[len(mine) - n_long:]
        lengths = count[short]
        at = np.repeat(list_start[short] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        merged = lists[at]
        found = np.bincount(merged[merged < x], minlength=x)
        near = np.flatnonzero((found >= max(1, least - n_long)) & (size[:x] * 100 >= size[x] * threshold))
        if not len(near):
            continue
        probes = long[~dense[long]] * len(sets) + near[:, None]
        hits = entries[np.minimum(np.searchsorted(entries, probes), len(entries) - 1)] == probes
        common = found[near] + hits.sum(axis=1) + flags[row[long[dense[long]]], :x].sum(axis=0, dtype=np.int32)[near]
        linked = near[common * 100 >= threshold * (size[x] + size[near] - common)]
        groups, first = np.unique(group[linked], return_index=True)
        links.extend((int(order[x]), int(order[y])) for y in linked[first])
        group[:x][np.isin(group[:x], groups)] = x
    return links


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles and component_id (smallest doc_id reachable by links) of every document."""
    prepare_python(documents.sparkSession)
    described = describe_sets(documents)
    sets = candidate_sets(documents, described)
    links = materialise(search_links(sets, neighbourhoods(sets)), "near-duplicate-links")
    linked = connected_components(links)
    first = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"),
                                                                       F.count(F.lit(1)).alias("copies"))
    first = first.join(linked, first.set_key == linked.node, "left").select(
        "set_key", "first_id", "copies", F.coalesce("component", "set_key").alias("component"))
    groups = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = first.join(groups, "component").select("set_key", "copies", "component_id")
    filled = join_groups(described.where("n_shingles > 0"), groups, "set_key", "copies", described.count()).select(
        "doc_id", "row_key", "n_shingles", "component_id")
    return filled.unionByName(described.where("n_shingles = 0").select(
        "doc_id", "row_key", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group that links connect, with all columns: that with the smallest doc_id.

    Documents without words link with nothing and all stay.
    """
    dropped = materialise(near_duplicates(documents).where("n_shingles > 0 and doc_id <> component_id").select("row_key"), "near-copies")
    rows = key_filter(dropped, dropped.count())

    @F.arrow_udf("boolean")
    def may_be_dropped(key: pa.Array) -> pa.Array:
        return pa.array(in_filter(key.to_numpy(zero_copy_only=False), rows.value))

    # Most documents are certainly kept and stay where they are; the others are looked up.
    marked = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).withColumn(
        "marked", may_be_dropped("row_key"))
    unsure = marked.where("marked").join(dropped, "row_key", "left_anti")
    return marked.where(~F.col("marked")).select("row.*").unionByName(unsure.select("row.*"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents")).drop("row_key")
