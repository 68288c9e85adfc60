"""The mix hits its targets, keeps its limits and doesn't depend on how rows are split."""

from __future__ import annotations

import random

from bucketeer.llm import mixing


def made_up_documents():
    rng = random.Random(5)
    rows = []
    for source, count in (("a", 900), ("b", 30), ("Ü", 200), (None, 60), ("blank", 4)):
        for _ in range(count):
            words = 0 if source == "blank" else rng.choice([1, 2, 30, 80, 400])
            rows.append((len(rows), source, "w\t" * words if words else rng.choice([None, "", " \n"]), "x"))
    return rows + [rows[0], rows[0]]


def test_targets_and_limits(spark, monkeypatch):
    rows = made_up_documents()
    schema = "doc_id long, source string, text string, size string"
    results = []
    for block_rows, parts in ((10_000, 1), (25, 3), (25, 7)):
        monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
        found = mixing.mix(spark.createDataFrame(rows, schema).repartition(parts)).collect()
        assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
        sizes, taken, targets = {}, {}, {}
        for r in found:
            assert 0 <= r.copies <= 3 and (r.size or not r.copies)
            sizes[r.source] = sizes.get(r.source, 0) + r.size
            taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
            targets[r.source] = r.target
        assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
        for source, target in targets.items():
            assert target <= 3 * sizes[source] + 1e-6
            assert abs(taken[source] - target) <= 400
        # "a" weighs 5, "b" 2, "blank" 1, "Ü" 5 and the missing source 2; "b" stops at three times its size.
        assert targets["b"] == 3 * sizes["b"] and abs(targets["a"] - targets["Ü"]) < 1e-3 or targets["Ü"] == 3 * sizes["Ü"]
        results.append(sorted((r.doc_id, r.copies) for r in found))
    assert results[1] == results[2]


def test_chances_are_fair():
    rng = random.Random(1)
    sizes, rounds = [50, 20, 20, 5, 1], 20_000
    taken = [0.0] * len(sizes)
    for _ in range(rounds):
        chances = mixing.settle_block(sizes, 0.3, [rng.random() for _ in sizes])
        assert sum(0 < x < 1 for x in chances) <= 1
        assert abs(sum(x * s for x, s in zip(chances, sizes)) - 0.3 * sum(sizes)) < 1e-6
        taken = [a + b for a, b in zip(taken, chances)]
    assert all(abs(x / rounds - 0.3) < 0.02 for x in taken)
    taken = [0.0] * 3
    for _ in range(rounds):
        taken = [a + b for a, b in zip(taken, mixing.settle_pairs([7, 3, 4], [0.2, 0.9, 0.5], [rng.random() for _ in range(3)]))]
    assert all(abs(x / rounds - y) < 0.02 for x, y in zip(taken, (0.2, 0.9, 0.5)))


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
