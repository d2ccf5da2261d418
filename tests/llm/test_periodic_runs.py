"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import random
from hashlib import sha256

from orderlake.llm.periodic_runs import periodic_runs, run_digests


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng):
    """Random words with repeated stretches, some just short of three periods."""
    kinds, words = rng.choice([1, 2, 3, 10, 1000]), []
    while len(words) < rng.choice([0, 5, 30, 200, 600]):
        part = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 80))]
        words += (part * 9)[:int(len(part) * rng.choice([1, 1, 2.9, 3, 3.2, 5, 8]))]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_brute_force(documents):
    rng = random.Random(8)
    texts = [made_up_text(rng) for _ in range(400)]
    texts += [None, "", " \n", "a", "a " * 23, "a " * 24, "a b " * 20000, "é\x1c " * 30, texts[0]]
    rows = periodic_runs(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = brute_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests(documents):
    low, high = "a b c d " * 6, "x y " * 12
    docs = documents([(1, f"{low} . {high} . {high}"), (2, "no runs  here"), (3, None)])
    rows = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert tuple(rows[1])[:6] == (1, 3, 25, 24, 2, 12000)
    assert rows[1].runs_sha256 == sha256(b"0,24,4\n25,24,2\n50,24,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == sha256(b"a b c d . x y . x y").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].collapsed_sha256 == sha256(b"no runs here").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == sha256(b"").hexdigest()


def test_empty_table(documents):
    assert run_digests(periodic_runs(documents([]))).count() == 0
