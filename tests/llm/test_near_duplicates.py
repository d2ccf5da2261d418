"""Duplicate classes against all pairs compared by brute force; signatures against true similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import near_duplicates as nd
from orderlake.llm.components import components
from orderlake.llm.text_arrays import text_chunks


def shingles(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if similarity(sets[a], sets[b]) >= 0.8:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new" + str(rng.randrange(10**6))
    return " ".join(words)


def test_classes_equal_brute_force(documents):
    rng = random.Random(12)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(60):
        base = " ".join(rng.choice(vocabulary) for _ in range(rng.randint(40, 400)))
        texts += [edited(rng, base, rng.randint(0, 4)) for _ in range(rng.choice((1, 1, 2, 5)))]
    shared = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts += [shared + " " + " ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(30)]
    texts += ["same words", "same words", "same  words\n", "other", None, "", " ", "one two three four five six"]
    texts += ["la " * 3000, "la " * 2900, "la " * 1000]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = documents(rows).selectExpr("*", "1 as content", "2 as class_id").repartition(4)
    assert {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()} == brute_force(rows)


def test_families_of_one_template_are_found(documents):
    rng = random.Random(5)
    template = [f"t{k}" for k in range(182)]
    texts = []
    for family in range(200):
        own = [f"f{family}x{k}" for k in range(5)]
        texts += [" ".join(template + own + [f"m{family}y{member}z{k}" for k in range(19)]) for member in range(2)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = [shingles(texts[k]) for k in range(3)]
    assert similarity(sets[0], sets[2]) < 0.8 <= similarity(sets[0], sets[1])
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(documents(rows)).collect()}
    assert got == {k: k - k % 2 for k in range(400)}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    base = [f"w{rng.randrange(900)}" for _ in range(600)]
    texts = [" ".join(base), " ".join(base[:450]), " ".join(base * 2), "x", "x y z"]
    (chunk,) = text_chunks(pa.array(texts * 1))
    elements, text = nd.weighted_elements(chunk)
    signature = nd.dart_signatures(elements, text, len(texts))
    for a, b in combinations(range(len(texts)), 2):
        true = similarity(shingles(texts[a]), shingles(texts[b]))
        assert np.mean(signature[a] == signature[b]) == pytest.approx(true, abs=0.15)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 90)] + [(3, 3), (500, 499), (499, 500)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in [7, *range(20, 90)]}, 499: 499, 500: 499}


def test_empty_and_null_rows(documents):
    assert nd.duplicate_classes(documents([])).count() == 0
    got = nd.duplicate_classes(documents([(None, "a b"), (None, "a b"), (2, "a b"), (1, None)])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (0, 0), (1, 1), (2, 2)]
