"""Packing: ids equal the tokenizers library's, no gaps, and near the least number of sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm import packing


def test_pieces_hold_the_ids_of_whole_texts(documents, tokenizer_dir):
    rng = random.Random(5)
    signs = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "'s", "don't", "é", "9", ".", "!", "<|endoftext|>", "中"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "word " * 3000, "x" * 5000, "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n"]
    docs = documents(list(enumerate(texts)))
    rows = packing.token_pieces(docs, str(tokenizer_dir / "byte_bpe_50k.tiktoken"), 64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.ids_crc32 == crc32(r.ids)
        assert r.start == sum(x.length for x in by_doc[r.doc_id])
        by_doc[r.doc_id].append(r)
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in by_doc[doc_id]), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 64 for r in by_doc[doc_id][1:]) and by_doc[doc_id][0].length <= 64


def sequences(places):
    fill = defaultdict(list)
    for length, _, number, first, offset in places:
        for k in range(number):
            fill[first + k].append((offset, length))
    return fill


def test_plan_places_every_piece_without_gaps():
    rng = random.Random(2)
    for capacity in (5, 20, 100):
        for _ in range(40):
            histogram = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(0, 15))}
            places = packing.packing_plan(histogram, capacity)
            ranks = defaultdict(list)
            for length, start, number, _, _ in places:
                ranks[length] += range(start, start + number)
            assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in histogram.items()}
            for items in sequences(places).values():
                at = 0
                for offset, length in sorted(items):
                    assert offset == at
                    at += length
                assert at <= capacity


def least_bins(items, capacity):
    """Brute force over all assignments of a few items."""
    best = [len(items)]

    def put(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] >= items[i] and bins[k] not in bins[:k]:
                put(i + 1, bins[:k] + [bins[k] - items[i]] + bins[k + 1:])
        put(i + 1, bins + [capacity - items[i]])

    put(0, [])
    return best[0]


def test_plan_is_near_the_optimum():
    rng = random.Random(7)
    extra = 0
    for _ in range(60):
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        histogram = {k: items.count(k) for k in items}
        extra += len(sequences(packing.packing_plan(histogram, 20))) - least_bins(items, 20)
    assert 0 <= extra <= 3


def test_packed_table_joins_pieces_and_places(documents, tokenizer_dir):
    rng = random.Random(1)
    texts = [" ".join("ab" for _ in range(rng.randint(0, 90))) for _ in range(200)] + ["same words"] * 3000 + [None]
    docs = documents(list(enumerate(texts))).selectExpr("*", "1 as length", "2 as sequence_id")
    out = packing.packed_documents(docs, str(tokenizer_dir / "byte_bpe_50k.tiktoken"), 64).toPandas()
    assert out.groupby("doc_id").size().sum() == len(out) and out["doc_id"].nunique() == len(texts)
    for _, rows in out.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows["offset"].to_numpy() == np.r_[0, rows["length"].cumsum()[:-1]]).all() and rows["length"].sum() <= 64
    assert out["sequence_id"].nunique() <= -(-out["length"].sum() // 64) + 2


def test_empty_table(documents, tokenizer_dir):
    assert packing.packed_documents(documents([]), str(tokenizer_dir / "byte_bpe_50k.tiktoken")).count() == 0
