"""Quality rules against a brute-force count, and junk against ordinary documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from orderlake.llm import quality_rules
from orderlake.llm.quality_rules import NAMES, STATISTICS, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_brute_force(documents):
    rng = random.Random(4)
    signs = ["a", "b", "fé", "中", "f", " ", " ", "\n", "\t", "\x0b", "\x0c", "\r", "\x1c", " ", "#", "|", "a b a b a b ", "x\n"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "f", " \n ", "w " * 5000, "\n\n"]
    rows = quality_verdicts(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, repr(texts[r.doc_id])
        assert r.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r.base_failed and r.kept)


def test_junk_is_rejected_and_prose_stays(documents):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(12, 400))) for _ in range(600)]
    junk = ["### ".join(rng.choice(words) for _ in range(80)) for _ in range(30)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None])) for i, t in enumerate(prose + junk)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(documents(rows)).collect()}
    assert all(kept[i] for i in range(len(prose)))
    assert not any(kept[i] for i in range(len(prose), len(rows)))


def concentrated(x):
    """Minimum covariance determinant of one group by concentration steps, in numpy."""
    floors = np.diag([floor ** 2 for _, floor in STATISTICS.values()])
    low, centre, high = np.percentile(np.round(x, 2), [25, 50, 75], axis=0)
    scatter, before = np.diag(((high - low) / 1.349) ** 2) + floors, np.inf
    while True:
        off = x - centre
        d = np.round(np.log(np.einsum("ij,jk,ik->i", off, np.linalg.inv(scatter), off) + 1e-6), 2)
        near = x[d <= np.percentile(d, 75)]
        centre, scatter = near.mean(0), np.cov(near.T, bias=True) * quality_rules.CONSISTENCY + floors
        now = np.linalg.slogdet(scatter)[1]
        if now >= before - 0.01:
            return centre, scatter
        before = now


def test_estimates_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {g: rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + (rng.random((n, 1)) < 0.1) * 9
              for g, n in ((1, 1), (2, 7), (3, 300), (4, 2000))}
    rows = [(g, *map(float, v)) for g, x in groups.items() for v in x]
    vectors = spark.createDataFrame(rows, ["_group", *NAMES])
    found = {r["_group"]: r for r in quality_rules.robust_estimates(vectors).collect()}
    assert found.keys() == groups.keys()
    for g, x in groups.items():
        centre, scatter = concentrated(x)
        assert found[g]["n"] == len(x)
        assert np.allclose([found[g][f"m_{a}"] for a in NAMES], centre, atol=1e-6)
        assert np.allclose([found[g][f"c_{i}_{j}"] for i, j in quality_rules.PAIRS], [scatter[i, j] for i, j in quality_rules.PAIRS], atol=1e-6)


def test_empty_table(documents):
    assert quality_verdicts(documents([])).count() == 0
