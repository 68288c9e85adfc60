"""Benchmark decontamination: which documents hold word windows of benchmark items.

A prefix-filtered set join. Every window of an item is a set of words ordered by
rarity in the documents. A document that contains the window contains all its
words, so its rarest word alone is the necessary prefix: only document words
that are such a prefix become candidates. Length and position bounds then tell
where the window would have to start and whether it fits into the document, and
the words at that place are compared exactly.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
compared after lower-casing A to Z. An item of fewer words than a window is one
shorter window; an item without words has none. Null texts have no words.
Items that share an id count once; repeated documents each get their row.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketeer.llm.common import frees_memory, materialise, prepare_python, table, text_bytes

WINDOW_WORDS = 10
#: Benchmark items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000

#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class WindowIndex(NamedTuple):
    """Windows of some benchmark items, reached through their rarest word."""

    items: dict[tuple[bytes, ...], list[str]]  # window: ids of the items that have it
    places: dict[bytes, list[tuple[int, int]]]  # rarest word: (its offset, window length) of its windows


def item_windows(items: list[tuple[str, bytes]], window_words: int) -> dict[tuple[bytes, ...], list[str]]:
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window_words + 1)) if words else ():
            windows[tuple(words[start:start + window_words])].add(item_id)
    return {window: sorted(ids) for window, ids in windows.items()}


def build_index(windows: dict[tuple[bytes, ...], list[str]], frequency: dict[bytes, int]) -> WindowIndex:
    places = defaultdict(set)
    for window in windows:
        rarest = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        places[window[rarest]].add((rarest, len(window)))
    return WindowIndex(windows, {word: sorted(x) for word, x in places.items()})


def find_windows(words: list[bytes], index: WindowIndex) -> tuple[list[tuple[int, int]], set[str]]:
    """Word spans covered by windows, merged where they overlap, and the items they belong to."""
    spans, found = [], set()
    for at in [i for i, word in enumerate(words) if word in index.places]:
        for offset, length in index.places[words[at]]:
            start = at - offset
            if start >= 0 and start + length <= len(words):
                ids = index.items.get(tuple(words[start:start + length]))
                if ids:
                    spans.append((start, start + length))
                    found.update(ids)
    return merge_spans(spans), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def word_frequencies(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the words occurs, over all documents."""
    wanted = documents.sparkSession.sparkContext.broadcast(frozenset(words))

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts.update(wanted.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.toLocalIterator()}


def search(rows: DataFrame, index: WindowIndex) -> DataFrame:
    """Add the index's windows to the hits and items of rows of (row, text, n_words, hits, items)."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>")
    @frees_memory
    def found(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, hits, items in batches:
            out = []
            for content, spans, ids in zip(text_bytes(text), hits.to_pylist(), items.to_pylist()):
                words = words_of(content)
                new_spans, new_ids = find_windows(words, shared.value)
                spans = merge_spans([(x["start"], x["end"]) for x in spans] + new_spans) if spans else new_spans
                out.append({"n_words": len(words), "hits": [{"start": a, "end": b} for a, b in spans],
                            "items": sorted(new_ids.union(ids))})
            yield pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string()))]))

    return rows.select("row", "text", found("text", "hits", "items").alias("found")).select("row", "text", "found.*")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Every document as struct ``row`` with n_words, hits (word spans) and items (sorted ids).

    The benchmark is taken in blocks of bounded size, each sent to all tasks;
    with more than one block the findings so far are written between passes.
    """
    prepare_python(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                            F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                            F.expr("cast(array() as array<string>)").alias("items"))
    items = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    block = [(i or "", (text or "").encode()) for i, text in islice(items, items_per_pass)]
    while True:
        windows = item_windows(block, window_words)
        frequency = word_frequencies(documents, {word for window in windows for word in window}) if windows else {}
        rows = search(rows, build_index(windows, frequency))
        block = [(i or "", (text or "").encode()) for i, text in islice(items, items_per_pass)]
        if not block:
            return rows.drop("text")
        rows = materialise(rows, "benchmark-hits")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, all columns unchanged."""
    return benchmark_hits(documents, benchmark).where(F.size("hits") == 0).select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found."""
    return benchmark_hits(documents.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against every benchmark item."""
    return contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
