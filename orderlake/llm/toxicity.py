"""Toxicity by weak supervision: many voters, a generative label model, a linear classifier.

1. Words and word beginnings that mark toxic documents are mined from a bounded
   sample of labelled rows; with a list of common insults and patterns of writing
   they make up the voters.
2. All documents vote. The label model sees only how often each combination of
   votes occurs, a table bounded by the number of voters, and estimates the share of
   toxic documents and each voter's accuracy by expectation maximisation. Voters
   that agree more than their accuracies explain share their weight.
3. A logistic classifier over the mined markers is trained on the posterior labels
   and scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored
from orderlake.llm.text_arrays import SpanHasher, TextChunk, mix, text_chunks, words_of

# Labelled rows used at most, those with the smallest hash of their id.
MAX_LABELLED = 40_000
MAX_MARKERS = 2_000
MIN_TOXIC = 3
THRESHOLD = 0.3
# Bytes of a word's beginning that count as a marker; 0: the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
INSULTS = ["asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless"]
PARTS = 2
VOTERS = len(BEGINNINGS) * PARTS + 2


# Words are runs of ASCII letters and of all bytes of other letters; texts come in lower case.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False


def markers_of(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text of each. The last three bits name the kind."""
    words = words_of(chunk, NOT_LETTERS)
    hasher = SpanHasher(chunk.data)
    hashes, texts = [], []
    for kind, length in enumerate(BEGINNINGS):
        some = words.ends - words.starts > length if length else slice(None)
        starts = words.starts[some]
        own = hasher(starts, starts + length if length else words.ends)
        hashes.append((own & ~np.uint64(7)) | np.uint64(kind))
        texts.append(words.text[some])
    return np.concatenate(hashes), np.concatenate(texts)


def marker_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each marker occurs, summed per chunk."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for chunk in text_chunks(batch.column(0)):
            hashes, text = markers_of(chunk)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            if not len(hashes):
                continue
            once = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]
            hashes, labels = hashes[once], toxic[chunk.first + text[once]].astype(np.int64)
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            with_toxic = np.add.reduceat(labels, first)
            number = np.diff(np.r_[first, len(hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(with_toxic), pa.array(number - with_toxic)],
                                             names=["marker", "toxic", "other"])


def mined_markers(sample: DataFrame) -> np.ndarray:
    """The markers with the highest odds of a toxic text in a stored sample of ``text, toxic``; sorted."""
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    counts = (sample.select("text", "toxic").mapInArrow(marker_counts, "marker long, toxic long, other long")
              .groupBy("marker").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o")))
    odds = F.ln((F.col("t") + 0.5) / toxic) - F.ln((F.col("o") + 0.5) / other)
    least = max(MIN_TOXIC, round(0.002 * toxic))
    best = (counts.where((F.col("t") >= least) & (odds > 3)).orderBy((odds * F.sqrt("t")).desc(), "marker")
            .limit(MAX_MARKERS).select("marker").collect())
    return np.sort(np.array([r.marker for r in best], np.int64).view(np.uint64))


@dataclass
class Voters:
    """``known`` are the sorted markers; a marker's kind and a part drawn at random choose its voter."""

    known: np.ndarray

    def __post_init__(self):
        insults = "\n".join(INSULTS).encode()
        (chunk,) = text_chunks(pa.array([insults], pa.binary()))
        words = words_of(chunk, NOT_LETTERS)
        self.insults = np.sort(SpanHasher(chunk.data)(words.starts, words.ends) & ~np.uint64(7))
        self.table = np.zeros(1 << 16, bool)
        self.table[self.known >> np.uint64(48)] = True
        self.table[self.insults >> np.uint64(48)] = True

    def found(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and position in ``known`` of each marker found, and which texts hold an insult."""
        hashes, text = markers_of(chunk)
        maybe = self.table[hashes >> np.uint64(48)]
        hashes, text = hashes[maybe], text[maybe]
        insulting = np.zeros(len(chunk.ends), bool)
        insulting[text[np.isin(hashes, self.insults)]] = True
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        hit = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        pairs = np.unique(np.stack([text[hit], at[hit]]), axis=1)
        return pairs[0], pairs[1], insulting

    @property
    def features(self) -> int:
        """A feature for each marker, each voter and for any vote of a marker or insult."""
        return len(self.known) + VOTERS + 1

    def votes(self, chunk: TextChunk, shouting: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The votes on each text as bits, and all features found with the text of each, sorted by text."""
        text, marker, insulting = self.found(chunk)
        hashes = self.known[marker]
        voter = (hashes & np.uint64(7)).astype(np.int64) * PARTS + (mix(hashes) % np.uint64(PARTS)).astype(np.int64)
        out = np.zeros(len(chunk.ends), np.int64)
        np.bitwise_or.at(out, text, np.int64(1) << voter)
        out |= insulting.astype(np.int64) << (VOTERS - 2)
        some = np.flatnonzero(out)
        out |= shouting.astype(np.int64) << (VOTERS - 1)
        voted, voters = np.nonzero(out[:, None] >> np.arange(VOTERS) & 1)
        texts = np.concatenate([text, voted, some])
        features = np.concatenate([marker, voters + len(self.known), np.full(len(some), len(self.known) + VOTERS)])
        order = np.argsort(texts, kind="stable")
        return out, texts[order], features[order]


def label_model(votes: np.ndarray, numbers: np.ndarray, toxic: np.ndarray, other: np.ndarray, steps: int = 50) -> np.ndarray:
    """The chance that documents with each combination of votes are toxic.

    ``votes`` is combinations x voters, ``numbers`` how many documents cast them,
    ``toxic`` and ``other`` how many of the labelled sample.
    """
    start = (toxic.sum() + 0.5) / (toxic.sum() + other.sum() + 1)
    # Each voter's rate among toxic and among other documents, first from the labelled ones.
    rates = np.stack([(votes.T @ c + 0.5) / (c.sum() + 2) for c in (toxic, other)])
    share, weight = start, np.ones(votes.shape[1])
    for _ in range(steps):
        evidence = weight * (votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1])))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence.sum(axis=1), -30, 30)))
        mass = [posterior * numbers + toxic, (1 - posterior) * numbers + other]
        share = float(np.clip(mass[0].sum() / (mass[0].sum() + mass[1].sum()), 1e-4, 0.5))
        rates = np.stack([np.clip((votes.T @ m + 0.5) / (m.sum() + 2), 1e-6, 1 - 1e-6) for m in mass])
        # Correlation that is left within the classes: voters that repeat each other count less.
        within = np.zeros((votes.shape[1],) * 2)
        for m, r in zip(mass, rates):
            centred = votes - r
            within += (centred * m[:, None]).T @ centred
        spread = np.sqrt(np.maximum(np.diag(within), 1e-9))
        weight = 1 / np.maximum(1, np.clip(within / np.outer(spread, spread), 0, 1).sum(axis=1))
    return posterior


def fit_linear(text: np.ndarray, marker: np.ndarray, target: np.ndarray, markers: int, steps: int = 400) -> np.ndarray:
    """Logistic weights of each feature and, last, the constant, for soft targets."""
    weights, speed = np.zeros(markers + 1), np.zeros(markers + 1)
    for _ in range(steps):
        score = weights[-1] + np.bincount(text, weights[marker], len(target))
        rest = target - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slope = np.r_[np.bincount(marker, rest[text], markers), rest.sum()] / np.sqrt(np.r_[np.bincount(marker, minlength=markers), len(target)] + 1)
        speed = 0.9 * speed + 0.1 * (slope - 0.01 * np.r_[weights[:-1], 0])
        weights += 0.5 * speed
    return weights


def _lower(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Lower-case texts and whether a text shouts: over a third of its ASCII letters are capitals."""
    small = F.char_length(F.regexp_replace("text", "[^a-z]+", ""))
    large = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    return docs.select(F.lower("text").alias("text"), F.coalesce(2 * large > small + 20, F.lit(False)).alias("shouting"), *columns)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``, learnt from ``labels`` (``doc_id, toxic``).

    Only texts are scored; null and empty texts get the score of a text without
    any marker. Labels that are null are left out, repeated ones count once, as
    toxic if any of them is. ``predicted`` is 1 from a score of 0.3.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    # At most MAX_LABELLED pairs of numbers.
    sample = stored(_lower(docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "labels")), "doc_id"), "toxic"), "toxicity-sample")
    voters = spark.sparkContext.broadcast(Voters(mined_markers(sample)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shouting = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(0)):
                votes, _, _ = voters.value.votes(chunk, shouting[chunk.first:chunk.first + len(chunk.ends)])
                kinds, numbers = np.unique(votes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(numbers)], names=["votes", "n"])

    def vote_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shouting, toxic = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2)
            for chunk in text_chunks(batch.column(0)):
                n = len(chunk.ends)
                votes, text, marker = voters.value.votes(chunk, shouting[chunk.first:chunk.first + n])
                offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes), toxic.slice(chunk.first, n), pa.ListArray.from_arrays(pa.array(offsets), pa.array(marker.astype(np.int32)))],
                    names=["votes", "toxic", "markers"])

    counted = {r.votes: r.n for r in _lower(docs).mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    # Bounded by MAX_LABELLED rows and sorted, so the fit does not depend on their order.
    rows = sorted((r.votes, r.toxic, tuple(r.markers)) for r in sample.mapInArrow(vote_sample, "votes long, toxic int, markers array<int>").collect())
    kinds = sorted({*counted, *(r[0] for r in rows)})
    place = {k: i for i, k in enumerate(kinds)}
    of = np.array([place[r[0]] for r in rows], np.int64)
    labelled = np.array([r[1] for r in rows], np.int64)
    # Labelled documents weigh as much as all others, so the classes keep their meaning.
    anchor = sum(counted.values()) / max(1, len(rows))
    bits = (np.array(kinds, np.int64)[:, None] >> np.arange(VOTERS)) & 1
    posterior = label_model(bits, np.array([counted.get(k, 0) for k in kinds], float),
                            anchor * np.bincount(of[labelled == 1], minlength=len(kinds)),
                            anchor * np.bincount(of[labelled != 1], minlength=len(kinds))) if kinds else np.zeros(0)
    text = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
    marker = np.array([m for r in rows for m in r[2]], np.int64)
    weights = spark.sparkContext.broadcast(fit_linear(text, marker, posterior[of], voters.value.features))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shouting = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(0)):
                n = len(chunk.ends)
                _, text, marker = voters.value.votes(chunk, shouting[chunk.first:chunk.first + n])
                total = weights.value[-1] + np.bincount(text, weights.value[marker], n)
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(chunk.first, n), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                                 names=["doc_id", "score"])

    scored = _lower(docs, F.col("doc_id").cast("long")).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores_table(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a quarter of the ids is held out from the labels to measure them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    scores = toxicity_scores(read_table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
