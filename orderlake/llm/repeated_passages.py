"""Removing passages that earlier documents already hold: suffixes in sorted buckets.

A byte goes when a 50-byte string over it also starts in a document with a
smaller id. Comparing every suffix of the corpus would move its text fifty times
over. Instead each 50-byte window is led by the 19-byte token in it whose hash is
smallest: equal windows have equal leading tokens, and on average seventeen
neighbouring windows share one, so they travel as one short run of text.

1. Leading tokens that occur once cannot lead a repeated window. They are sorted
   out by a bitmap of fixed size; more text than it can tell apart means more runs
   to compare, never other results. A second bitmap names the tokens whose runs
   differ; only those runs travel with their text.
2. Runs are reduced to the first document of each distinct run, before and after
   the shuffle, so a passage that many documents share is one row.
3. Sampled splitters range-partition the runs by leading token. Equal tokens never
   fall on both sides of a boundary. Each bucket sorts its windows by token and
   content and gives every distinct window its first document.
4. A document keeps the windows it is first to hold; in every other repeated run
   all windows are older elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import read_table
from orderlake.llm.text_arrays import SpanHasher, TextChunk, mix, text_chunks

SPAN = 50
TOKEN = 19
# Windows that one token can lead; a power of two.
REACH = SPAN - TOKEN + 1
FILTER_BITS = 27
BLOCK_BITS = 10
NO_ID = (1 << 63) - 1
LOW = np.uint64(0xFFFFFFFF)


@dataclass
class Runs:
    """Neighbouring windows with one leading token: ``starts`` to ``starts + counts``."""

    tokens: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def contents(self, hasher: SpanHasher) -> np.ndarray:
        """Hashes of the runs' whole texts."""
        return hasher(self.starts, self.starts + self.counts + SPAN - 1)

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(self.tokens[keep], self.starts[keep], self.counts[keep])


def window_runs(chunk: TextChunk, hasher: SpanHasher) -> Runs:
    """The runs of all windows that lie within one text, at most ``REACH`` windows each."""
    n = len(chunk.data)
    if n < SPAN:
        none = np.zeros(0, np.int64)
        return Runs(none.astype(np.uint64), none, none)
    at = np.arange(n - TOKEN + 1)
    least = hasher(at, at + TOKEN)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    stops = np.repeat(chunk.ends, chunk.ends - chunk.starts)[:len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + SPAN <= stops)
    if not len(windows):
        return Runs(least[:0], windows, windows)
    own = mix(least[windows])  # the smallest hashes are crowded; mixed again they fill all bits
    new = np.r_[True, (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)]
    first = np.flatnonzero(new)
    counts = np.diff(np.r_[first, len(windows)])
    if counts.max() > REACH:  # one token again and again
        parts = -(-counts // REACH)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, counts = np.repeat(first, parts) + REACH * number, np.repeat(counts, parts) - REACH * number
        counts = np.minimum(counts, REACH)
    return Runs(own[first], windows[first], counts)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def leading_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """32 more bits of each run's leading token and 32 of its content, packed in blocks by the token's first bits."""
    for batch in batches:
        packed = [np.zeros(0, np.uint64)]
        blocks = [np.zeros(0, np.uint64)]
        for chunk in text_chunks(batch.column(0)):
            hasher = SpanHasher(chunk.data)
            runs = window_runs(chunk, hasher)
            blocks.append(runs.tokens >> np.uint64(64 - BLOCK_BITS))
            packed.append(((runs.tokens << np.uint64(BLOCK_BITS)) & ~LOW) | (runs.contents(hasher) & LOW))
        block = np.concatenate(blocks)
        order = np.argsort(block, kind="stable")
        rest = np.concatenate(packed)[order]
        cuts = np.searchsorted(block[order], np.arange((1 << BLOCK_BITS) + 1))
        full = np.flatnonzero(np.diff(cuts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array([rest[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())],
            names=["block", "runs"])


def repeated_bits(key: tuple, table: pa.Table) -> pa.Table:
    """The bitmaps of one block: tokens that occur again, and those that occur in different runs."""
    runs = np.sort(np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint64))
    slots = (runs >> np.uint64(64 - FILTER_BITS + BLOCK_BITS)).astype(np.int64)
    again = runs[1:] >> np.uint64(32) == runs[:-1] >> np.uint64(32)
    maps = []
    for found in (again, again & (runs[1:] != runs[:-1])):
        bits = np.zeros(1 << (FILTER_BITS - BLOCK_BITS), np.uint8)
        bits[slots[1:][found]] = 1
        maps.append(pa.array([np.packbits(bits).tobytes()], pa.binary()))
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "again": maps[0], "differing": maps[1]})


def repeated_tokens(texts: DataFrame) -> tuple[bytes, bytes]:
    """Bitmaps of the leading tokens that occur again and that occur in different runs: 32 MB for any corpus."""
    blocks = texts.select("text").mapInArrow(leading_token_blocks, "block int, runs binary")
    size = 1 << (FILTER_BITS - BLOCK_BITS - 3)
    again, differing = bytearray(size << BLOCK_BITS), bytearray(size << BLOCK_BITS)
    for row in blocks.groupBy("block").applyInArrow(repeated_bits, "block int, again binary, differing binary").collect():
        again[row.block * size:(row.block + 1) * size] = row.again
        differing[row.block * size:(row.block + 1) * size] = row.differing
    return bytes(again), bytes(differing)


def may_repeat(tokens: np.ndarray, bitmap: bytes) -> np.ndarray:
    at = tokens >> np.uint64(64 - FILTER_BITS)
    byte = np.frombuffer(bitmap, np.uint8)[at >> np.uint64(3)]
    return (byte >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which windows of each distinct run its first document is the first to hold.

    Rows come sorted by token; a token's rows are compared together.
    """
    held: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> pa.RecordBatch:
        doc = table.column("doc_id").to_numpy()
        older = np.zeros(len(doc), np.int64)
        rows = np.flatnonzero(table.column("text").is_valid().to_numpy())
        if len(rows):
            tokens, docs = table.column("token").to_numpy()[rows], doc[rows]
            (chunk,) = text_chunks(table.column("text").take(pa.array(rows)), 1 << 62)
            counts = chunk.ends - chunk.starts - SPAN + 1
            at, run = spread(chunk.starts, counts), np.repeat(np.arange(len(counts)), counts)
            content, token = SpanHasher(chunk.data)(at, at + SPAN), tokens[run]
            order = np.lexsort((content, token))
            content, token = content[order], token[order]
            new = np.flatnonzero(np.r_[True, (content[1:] != content[:-1]) | (token[1:] != token[:-1])])
            first = np.minimum.reduceat(docs[run][order], new)
            held_before = np.empty(len(order), bool)
            held_before[order] = np.repeat(first, np.diff(np.r_[new, len(order)])) < docs[run][order]
            bits = np.where(held_before, np.int64(1) << (at - chunk.starts[run]), 0)
            older[rows] = np.add.reduceat(bits, np.cumsum(counts) - counts)
        return pa.RecordBatch.from_arrays([pa.array(doc), table.column("run").combine_chunks(), pa.array(older)],
                                          names=["doc_id", "run", "older"])

    for batch in batches:
        if not len(batch):
            continue
        tokens = batch.column(0).to_numpy()
        cut = int(np.searchsorted(tokens, tokens[-1]))  # rows of the last token may go on
        if cut or (held and held[-1].column(0)[0].as_py() != tokens[0]):
            yield compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield compared(pa.Table.from_batches(held))


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each text for the join that brings it together with its first windows."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            texts = part.column(2).cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                names=["doc_id", "_id", "n_bytes", "packed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for each row of ``docs``.

    ``removed`` lists the maximal removed runs as ``start`` and ``length`` in
    bytes; ``kept`` holds the other bytes, joined (a cut may split a character).
    Texts are judged as they came in. A null text counts as empty, a null id as
    larger than all others; rows with one id don't remove each other's text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"))
    bitmaps = docs.sparkSession.sparkContext.broadcast(repeated_tokens(texts))

    def candidate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                hasher = SpanHasher(chunk.data)
                again, differing = bitmaps.value
                runs = window_runs(chunk, hasher)
                runs = runs.where(may_repeat(runs.tokens, again))
                compare = may_repeat(runs.tokens, differing)
                lengths = np.where(compare, runs.counts + SPAN - 1, 0)
                offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                data = chunk.data[spread(runs.starts, lengths)]
                texts_of = chunk.first + np.searchsorted(chunk.ends, runs.starts, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.tokens.view(np.int64)), pa.array(runs.contents(hasher).view(np.int64)), pa.array(ids[texts_of]),
                     pa.Array.from_buffers(pa.binary(), len(lengths),
                                           [pa.array(compare).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(data)])],
                    names=["token", "run", "doc_id", "text"])

    runs = texts.select("_id", "text").mapInArrow(candidate_runs, "token long, run long, doc_id long, text binary")
    distinct = runs.groupBy("token", "run", "text").agg(F.min("doc_id").alias("doc_id"))
    buckets = distinct.select("token", "doc_id", "run", "text").repartitionByRange("token").sortWithinPartitions("token")
    firsts = (buckets.mapInArrow(first_windows, "doc_id long, run long, older long").groupBy("doc_id")
              .agg(F.collect_list("run").alias("_runs"), F.collect_list("older").alias("_older")))
    packed = texts.select("doc_id", "_id", "text").mapInArrow(packed_texts, "doc_id long, _id long, n_bytes long, packed binary")
    joined = packed.join(firsts.withColumnRenamed("doc_id", "_first"), F.col("_id") == F.col("_first"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            texts = [codec.decompress(t, n, asbytes=True) if n else b""
                     for n, t in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist())]
            for chunk in text_chunks(pa.array(texts, pa.binary())):
                rows = batch.slice(chunk.first, len(chunk.ends))
                hasher = SpanHasher(chunk.data)
                runs = window_runs(chunk, hasher)
                runs = runs.where(may_repeat(runs.tokens, bitmaps.value[0]))
                text = np.searchsorted(chunk.ends, runs.starts, "right").astype(np.uint64)
                own = mix(runs.contents(hasher) + text)
                listed = rows.column(2)
                of = np.repeat(np.arange(len(rows), dtype=np.uint64), listed.value_lengths().fill_null(0).to_numpy())
                known = mix(listed.flatten().to_numpy().view(np.uint64) + of)
                order = np.argsort(known)
                known, masks = known[order], rows.column(3).flatten().to_numpy()[order]
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                mask = np.full(len(own), -1, np.int64)
                if len(known):
                    mask = np.where(known[at] == own, masks[at], mask)
                windows, run = spread(runs.starts, runs.counts), np.repeat(np.arange(len(own)), runs.counts)
                older = windows[(mask[run] >> (windows - runs.starts[run])) & 1 == 1]
                edges = np.zeros(len(chunk.data) + 1, np.int64)
                np.add.at(edges, older, 1)
                np.add.at(edges, older + SPAN, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept, removed = [], []
                for a, b in zip(chunk.starts, chunk.ends):
                    inside = np.zeros(b - a + 2, np.int8)
                    inside[1:-1] = gone[a:b]
                    turns = np.diff(inside)
                    begins, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
                    removed.append([{"start": s, "length": e - s} for s, e in zip(begins.tolist(), ends.tolist())])
                    kept.append((chunk.data[a:b][~gone[a:b]] if len(begins) else chunk.data[a:b]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return joined.select("doc_id", "n_bytes", "_runs", "_older", "packed").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start long, length long>>, kept binary")


def without_repeats_table(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document: counts and the checksum of the remaining bytes."""
    cut = without_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.length)").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
