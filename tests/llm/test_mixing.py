"""Source mixing: targets by brute force, balanced totals, no document over its limit."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from orderlake.llm import mixing


def reshared(sizes, weights=(3, 1, 2)):
    """Shares out 150% of all sizes by weight, again and again, until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    out = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.expovariate(0.02)))), "en",
            rng.choice(["b", "b", "b", "a", "ä", "Z", None])) for i in range(5000)]
    return out + [(9000, None, "en", "a"), (9001, "", None, None), (9001, "same id", None, "b"), (9001, "same id", None, "b")]


def test_mix_meets_targets(documents, rows):
    got = mixing.mixed_documents(documents(rows)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, t, _, _ in rows)
    targets = reshared(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 300
    again = mixing.mixed_documents(documents(rows[::-1]).repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 500):
        for sizes in (rng.integers(0, 900, n), np.full(n, 7)):
            out = mixing.fly(np.full(n, 0.3), sizes, rng)
            assert ((out > 0) & (out < 1)).sum() <= 2
            assert out.sum() == pytest.approx(0.3 * n) and out @ sizes == pytest.approx(0.3 * sizes.sum(), abs=1e-4)


def test_empty_tables(documents):
    assert mixing.mixed_documents(documents([])).count() == 0
    assert [r.taken for r in mixing.mixed_documents(documents([(1, None), (2, "")])).collect()] == [0, 0]
