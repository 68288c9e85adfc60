"""Repairs against all possible ones, on short conversations made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

from bucketeer.llm import conversation_repair as repair


def every_repair(rows, faults):
    """(cost, audit, rows left) of each edit of a short conversation that gives sound roles."""
    options = []
    for (role, text), fault in zip(rows, faults):
        cut = 3 * (fault == "truncated")
        row = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            row += [(cut, "K", [(role, text)])] + [(cut + 3, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(row)
    inserts = [(0, "", [])] + [(3, "I", [(r, "")]) for r in ("user", "assistant")] + [
        (6, "II", [(r, ""), (s, "")]) for r, s in product(("user", "assistant"), repeat=2)]
    spaced = [inserts]
    for row in options:
        spaced += [row, inserts]
    for edits in product(*spaced):
        left = [r for _, _, kept in edits for r in kept]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in left)):
            yield sum(x[0] for x in edits), "".join(x[1] for x in edits), left


def test_cheapest_repair(spark):
    rng = random.Random(2)
    texts = {"Fine.": "", "no end": "truncated", " \n": "blank", "Good?  ": "", "": "blank"}
    rows, expected = [], {}
    for conv_id in range(120):
        turns = [(rng.choice(["user", "assistant", "system", " ", "tool"]), rng.choice(list(texts))) for _ in range(rng.randrange(1, 4))]
        faults = [texts[t] or ("duplicate" if (r, t) in turns[:i] else "") for i, (r, t) in enumerate(turns)]
        faults = ["duplicate" if (r, t) in turns[:i] and f != "blank" else f for i, ((r, t), f) in enumerate(zip(turns, faults))]
        expected[conv_id] = min(every_repair(turns, faults), key=lambda x: x[:2])
        rows += [(conv_id, i, r, t, "x") for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = repair.audits(turns)
    left = {}
    for r in sorted(repair.repaired(turns, found).collect()):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: (r.cost, r.audit, left.get(r.conv_id, [])) for r in found.collect()}
    assert got == expected


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 5, "assistant", "x" * 200_000 + "."), (1, 5, "assistant", "x" * 200_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair.audits(turns).first()
    assert tuple(found) == (1, 1, 1, 1, 0, 2, 8, "DKKD")
    assert repair.audits(turns.where("conv_id = 2")).count() == 0


def chain(text):
    edit = repair.Edit()
    for letter in text:
        edit = repair.Edit(letter, edit)
    return edit


def test_audits_compare_like_texts(monkeypatch):
    rng = random.Random(4)
    for modulus in ((1 << 61) - 1, 3):  # with 3, most hashes collide
        monkeypatch.setattr(repair, "MODULUS", modulus)
        start = "".join(rng.choice("DIKR") for _ in range(40))
        audits = [start[:rng.randrange(41)] + "".join(rng.choice("DI") for _ in range(rng.randrange(6))) for _ in range(60)]
        for a, b in product(audits, repeat=2):
            assert (chain(a) < chain(b)) == (a < b)
        assert str(chain(start)) == start
