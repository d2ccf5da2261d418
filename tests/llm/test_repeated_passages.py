"""Removed passages equal a brute-force search over all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np

from orderlake.llm.repeated_passages import SPAN, without_repeats


def expected(rows):
    held: dict[int, set] = {}
    last = max([i for i, _ in rows if i is not None], default=0) + 1
    for i, t in rows:
        data = (t or "").encode()
        held.setdefault(last if i is None else i, set()).update(data[k:k + SPAN] for k in range(len(data) - SPAN + 1))
    out = []
    for i, t in rows:
        data = (t or "").encode()
        older = set().union(*[s for j, s in held.items() if j < (last if i is None else i)])
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - SPAN + 1):
            if data[k:k + SPAN] in older:
                gone[k:k + SPAN] = True
        out.append((-1 if i is None else i, len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out)


def test_equals_brute_force(documents):
    rng = random.Random(8)
    parts = ["".join(rng.choice("abcdé 中\n") for _ in range(rng.randint(10, 160))) for _ in range(40)]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 400), (203, "b" + "a" * 90), (204, "ab" * 300), (205, "x" + "ab" * 30),
             (206, parts[0] * 3), (206, parts[0] * 3), (None, parts[1] * 2), (207, "z" * 49), (208, "z" * 49)]
    rng.shuffle(rows)
    got = without_repeats(documents(rows).selectExpr("*", "1 as run", "2 as token").repartition(5)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, sum(x.length for x in r.removed), bytes(r.kept))
                  for r in got) == expected(rows)


def test_empty_table(documents):
    assert without_repeats(documents([])).count() == 0
