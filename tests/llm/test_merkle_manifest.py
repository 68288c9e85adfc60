"""Merkle proofs against trees built plainly, with odd groups, sizes and values."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bucketeer.llm import merkle_manifest as merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def path(tree, place):
    steps = []
    for level in tree[:-1]:
        steps.append((place % 2 == 1, level[place ^ 1] if place ^ 1 < len(level) else None))
        place //= 2
    return steps


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_proofs_match_plain_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BROADCAST_NODES", 3)
    sizes = {None: 1, "": 2, "de": 37, "é": 3, "z": 8}
    rows, i = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            rows.append((i, group, None if i % 5 == 0 else "Ünd " * (i % 3), "kept"))
            i += 1
    rows.append((0, None, None, "kept"))  # a repeated row is a leaf of its own
    table = spark.createDataFrame(rows, "id long, lang string, text string, digest_of string").withColumn(
        "digest", merkle.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    got = merkle.manifest(table, "lang", "id").withColumn("again", merkle.folded(F.col("digest"), F.col("path"))).collect()

    groups = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: levels([leaf(*r[:3]) for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0])]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    expected = []
    for n, g in enumerate(groups):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: r[0])
        expected += [(r[0], trees[g][-1][0], top[-1][0], path(trees[g], k) + path(top, n)) for k, r in enumerate(members)]
    assert sorted(((r.id, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(r.again == r.root and r.digest_of == "kept" for r in got)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, lang string, digest string")
    assert merkle.manifest(rows, "lang", "id").count() == 0
