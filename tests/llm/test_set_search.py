"""The search among shingle sets against comparing every pair."""

from __future__ import annotations

import numpy as np

from bucketeer.llm.jaccard_join import THRESHOLD, divide_skip


def groups(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest position that links connect each position to."""
    found = list(range(n))
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = [low if x == high else x for x in found]
    return found


def all_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    links = []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if common * 100 >= THRESHOLD * (len(a) + len(b) - common):
                links.append((i, j))
    return links


def test_variants_around_the_threshold_group_as_by_comparing_all_pairs():
    random = np.random.default_rng(7)
    for size in (1, 5, 40, 90):
        base = random.integers(0, 1 << 60, size).astype(np.uint64)
        sets = []
        for _ in range(80):
            kept = base[random.random(size) > random.choice([0, 0.05, 0.1, 0.2])]
            added = random.integers(0, 1 << 60, random.integers(0, 6)).astype(np.uint64)
            sets.append(np.unique(np.concatenate([base[:1], kept, added])))
        assert groups(80, divide_skip(sets)) == groups(80, all_links(sets))


def test_sets_without_common_shingles_have_no_links():
    assert divide_skip([np.array([i], np.uint64) for i in range(20)]) == []
