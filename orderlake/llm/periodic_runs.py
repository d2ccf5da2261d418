"""Periodic runs in texts: stretches of words that repeat with one period at least three times.

Boilerplate, broken crawls and looping generators leave such runs. They are found
at all periods without comparing all distances:

* short periods by direct scans, one per distance;
* longer ones by minimizers at several scales. A scale covers periods from ``p`` to
  about ``1.5 p``. It marks the least hash in each window of word groups as long as
  its longest period. Inside a run the marks repeat one period apart, and no equal
  group lies between, so a pair of neighbouring equal marks gives the period. Each
  pair is then extended as far as the words agree.

The work on a text is proportional to its length times the number of scales that
fit into it. Texts of a chunk share the numpy calls, whatever their lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_arrays import SpanHasher, mix, row_slices

# A run has at least this many words and this many periods.
MIN_LENGTH = 24
MIN_PERIODS = 3
# Periods up to this one are scanned directly: runs of longer ones hold more than MIN_LENGTH words.
SCANNED = MIN_LENGTH // MIN_PERIODS
SCALE_STEP = 1.5

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def sliding(least: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (minimum or maximum) over each window of ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return least(values[:len(values) - rest], values[rest:]) if rest else values


def minimizer_pairs(hashes: np.ndarray, width: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of neighbouring equal window minima ``shortest`` to ``longest`` apart."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    minima = np.concatenate([edge, sliding(np.minimum, hashes, width), edge])
    marks = np.flatnonzero(sliding(np.maximum, minima, width) == hashes)
    order = marks[np.argsort(hashes[marks], kind="stable")]
    apart = np.diff(order)
    found = (hashes[order[1:]] == hashes[order[:-1]]) & (apart >= shortest) & (apart <= longest)
    return order[:-1][found], apart[found]


def agreement(same: Callable[[np.ndarray], np.ndarray], most: np.ndarray) -> np.ndarray:
    """The greatest length up to ``most`` for which ``same`` holds, by bisection."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = same(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def lag_runs(words: np.ndarray, period: int) -> np.ndarray:
    """``start, end, period`` of maximal stretches whose words equal those ``period`` later."""
    equal = np.flatnonzero(words[period:] == words[:-period])
    need = max(MIN_LENGTH, MIN_PERIODS * period) - period
    if len(equal) < need:
        return np.zeros((0, 3), np.int64)
    cuts = np.flatnonzero(np.diff(equal) > 1)
    first, last = equal[np.r_[0, cuts + 1]], equal[np.r_[cuts, len(equal) - 1]]
    long = last - first + 1 >= need
    first, last = first[long], last[long]
    return np.stack([first, last + 1 + period, np.full(len(first), period)], 1)


def runs_of(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all runs in ``words``, numbers that are equal for equal words.

    ``words`` holds texts back to back, longest first, each ending before ``ends`` with
    a number of its own, so that no run crosses texts.
    """
    found = [lag_runs(words, p) for p in range(1, min(SCANNED, len(words) - 1) + 1)]
    sizes = np.diff(ends, prepend=0) - 1
    spans = SpanHasher(words, mix(words.astype(np.uint64)))
    shortest = SCANNED + 1
    while len(sizes) and MIN_PERIODS * shortest <= sizes[0]:
        longest = int(shortest * SCALE_STEP)
        size = int(ends[np.searchsorted(-sizes, -MIN_PERIODS * shortest, "right") - 1])
        starts = np.arange(max(size - longest + 1, 0))
        at, period = minimizer_pairs(spans(starts, starts + longest), 2 * shortest - longest + 1, shortest, longest)
        if len(at):
            ahead = agreement(lambda n: spans(at, at + n) == spans(at + period, at + period + n), size - at - period)
            back = agreement(lambda n: spans(at - n, at) == spans(at + period - n, at + period), at)
            runs = np.unique(np.stack([at - back, at + period + ahead, period], 1), axis=0)
            runs = runs[runs[:, 1] - runs[:, 0] >= MIN_PERIODS * runs[:, 2]]
            if all((words[a:b - p] == words[a + p:b]).all() for a, b, p in runs):
                found.append(runs)
            else:  # two hashes met by chance
                found += [lag_runs(words[:size], int(p)) for p in np.unique(period)]
        shortest = longest + 1
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that several distances fit has the least of them as its period.
    first = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs ``start, length, period`` of each text and the text without their repeats."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    numbers = dict(zip(set().union(*split), range(len(split), 1 << 62)))
    ends = np.cumsum([len(split[i]) + 1 for i in order])
    words = np.empty(ends[-1], np.int64)
    for place, i in enumerate(order):
        words[ends[place] - 1 - len(split[i]):ends[place] - 1] = [numbers[w] for w in split[i]]
        words[ends[place] - 1] = place
    found: list[list[tuple[int, int, int]]] = [[] for _ in split]
    runs = runs_of(words, ends)
    for place, (start, end, period) in zip(np.searchsorted(ends, runs[:, 0], "right").tolist(), runs.tolist()):
        found[order[place]].append((start - int(ends[place]) + 1 + len(split[order[place]]), end - start, period))
    for own, runs_here in zip(split, found):
        if runs_here:
            kept = bytearray(b"\1") * len(own)
            for start, length, period in runs_here:
                kept[start + period:start + length] = bytes(length - period)
            own = [w for w, k in zip(own, kept) if k]
        yield runs_here, b" ".join(own).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    Words are runs of characters other than ASCII white space, numbered from 0. A run is
    a stretch with least period ``period`` that has at least 24 words and three periods
    and that no neighbouring word extends. ``runs`` lists ``start, length, period`` by
    start, then period. ``collapsed`` is the text with only the first period of each run,
    its words joined by one space. Runs may overlap; a word goes if any run repeats it.
    A null text counts as empty; repeated rows give repeated rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part in row_slices(batch, 1):
                found, texts = zip(*text_runs(part.column(1).to_pylist()))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id bigint, runs array<{RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The strongest run of each document and checksums of all runs and of the collapsed text.

    The strongest run repeats its period most often, by the exact ratio; of equals the
    first. ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    best = F.expr(f"""aggregate(runs, cast(null as {RUN}),
        (a, r) -> if(a is null or r.length * a.period > a.length * r.period, r, a))""")
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.expr(f"sha2({lines}, 256)").alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
