"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from orderlake.llm import collocations as module
from orderlake.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = totals[lang]
        many = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        needless = {p[i:j] for p, a in many.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in many.items():
            if p not in needless:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, n, -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up_texts(seed, size):
    """Random words, the first ones common, with set phrases that occur often."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "#", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(words))]
    phrases = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(15)]
    for _ in range(size):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 60))]
        yield "".join(p + rng.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for p in parts)


def test_lists_equal_brute_force(documents, monkeypatch):
    rng = random.Random(4)
    texts = [(t, rng.choice(["en", "en", "de", None])) for t in made_up_texts(6, 500)] + [(None, "en"), ("", "fr"), ("only one", "es")]
    docs = documents([(i, t, lang) for i, (t, lang) in enumerate(texts)])
    # Short lists settle before all parts are open, long ones take everything.
    for least, most, reach in ((20, 5, 2), (20, 40, 1), (8, 30, 16), (30, 2000, 3)):
        monkeypatch.setattr(module, "MIN_COUNT", least)
        monkeypatch.setattr(module, "LIST_LENGTH", most)
        monkeypatch.setattr(module, "FIRST_REACH", reach)
        assert sorted(map(tuple, collocations(docs).collect())) == brute_force(texts, least, most)


def test_empty_table(documents):
    assert collocations(documents([])).count() == 0


def test_long_texts_are_counted_in_short_rows(documents):
    # Made-up text: 20,000 times the same piece of three words.
    texts = documents([(1, "one two three, " * 20_000)]).select("text", "lang")
    frequent = module.word_counts(texts).where("f >= 100")
    rows = [np.frombuffer(r.words, np.uint64) for r in module.word_rows(texts, frequent).collect()]
    assert max(map(len, rows)) <= module.ROW_WORDS + 4
    assert sum((r != 0).sum() for r in rows) == 60_000


def test_counting_takes_bounded_memory():
    # Made-up word numbers, all different: 2,000 texts of 1,000 words.
    words = np.random.default_rng(1).integers(1, 1 << 63, (2_000, 1_000)).astype(np.uint64)
    words[:, 0] = 0
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(words)), pa.array([w.tobytes() for w in words], pa.binary())], ["lang", "words"])
    tracemalloc.start()
    try:
        sizes = [len(b) for b in module.phrase_rows(iter([batch]), 5, lambda ids: np.ones(len(ids), bool))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 2_000 * 995
    assert max(sizes) <= 1 << 16
    assert peak < 100 << 20, peak
