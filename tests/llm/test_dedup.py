"""Exact and near duplicates against brute-force versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

from bucketeer.llm import exact_dedup, jaccard_join
from bucketeer.llm.common import ascii_lower


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = [w for w in lower(text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (i, len(sets[i]), root(i)) for i in texts}


def made_up_texts():
    """Texts made up for the test: chains of edits, copies, short, blank and missing ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ünd", "THE"]
    texts = {}
    for base in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 30, 60, 200]))]
        for _ in range(rng.choice([1, 2, 6])):
            texts[len(texts)] = " ".join(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    for text in (None, None, "", " \n ", "a b", "A  B", "a b c d e", "É", "é", texts[4].upper()):
        texts[len(texts)] = text
    return texts


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, set_key string")
    got = {row.doc_id: (row.doc_id, row.n_shingles, row.component_id)
           for row in jaccard_join.near_duplicates(documents).collect()}
    assert got == components(texts)


def test_large_neighbourhoods_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 300)
    texts = made_up_texts()
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in jaccard_join.near_duplicates(documents).collect()}
    assert got == {i: x[2] for i, x in components(texts).items()}


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(documents).count() == 0
    assert exact_dedup.copy_groups(documents).count() == 0
    assert exact_dedup.drop_copies(documents).count() == 0


def test_exact_copies(spark):
    rows = [(1, "Ab"), (2, "aB"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 100_000), (7, "x" * 100_000), (9, "ab ")]
    documents = spark.createDataFrame([(i, t, i, "c") for i, t in rows], "doc_id long, text string, kept long, text_sha256 string")
    got = exact_dedup.copy_groups(documents).collect()
    by_text = {}
    for i, t in rows:
        by_text.setdefault(lower(t), []).append(i)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == sorted(
        (i, max(by_text[lower(t)]), len(by_text[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows)
    assert sorted(r.doc_id for r in got if r.kept) == [2, 3, 4, 6, 7, 9]
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 6, 7, 9]


def test_ascii_lower_leaves_other_letters(spark):
    assert spark.createDataFrame([("AÉz",)], "t string").select(ascii_lower("t")).first()[0] == "aÉz"
