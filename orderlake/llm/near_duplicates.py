"""Near-duplicate documents: DartMinHash signatures, banded joining, exact comparison.

A document is the weighted set of its five-word shingles, weighted by their number.
DartMinHash throws darts at the area that the elements cover: an element of weight
w is w columns wide, and the darts of a column are drawn from a hash of the element
and the column alone, so equal elements of two documents are hit by the same darts.
Every dart has a coordinate and a height; each coordinate keeps its lowest dart.
Only darts low enough to matter are thrown, about ``k ln k + 2k`` for a signature of
``k`` coordinates however many elements there are.

Documents with an equal band of coordinates meet in a bucket. Its documents are
first compared with a few centres, all of them with the least document, and then,
where that left a bucket in several classes, with centres drawn anew. That joins
large groups of copies without making their pairs. The documents of buckets that are
still in several classes, such as many texts from one template, meet once more by
their rarest shingles: two similar sets always share one among those, so no link
within a bucket is lost. Every comparison is exact, over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.store import read_table, stored
from orderlake.llm.text_arrays import SpanHasher, TextChunk, mix, shingle_hashes, text_chunks, words_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
# Heights at which cells of a column end. Higher cells are thrown only for documents
# with so few elements that they need them.
CELLS = np.r_[0, 2.0 ** np.arange(-4, 1), np.outer(2.0 ** np.arange(0, 11), (1.5, 2)).ravel()]
_STEP = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
# Counters of elements; elements that share one only seem more common than they are.
COUNTERS = 1 << 20


@lru_cache(64)
def dart_numbers(area: float) -> np.ndarray:
    """Cumulative Poisson chances of 0, 1, 2, ... darts in a cell, in 32-bit steps."""
    most = int(area + 12 * np.sqrt(area) + 12)
    chances = np.exp(-area) * np.cumprod(np.r_[1.0, area / np.arange(1, most)])
    return (np.minimum(np.cumsum(chances), 1.0) * 2.0 ** 32).astype(np.uint64)


def weighted_elements(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """One element per column (shingle and its how-manieth occurrence) and its text, sorted by text."""
    words = words_of(chunk)
    hashes, text = shingle_hashes(SpanHasher(chunk.data)(words.starts, words.ends), words.text, SHINGLE)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    if len(hashes):
        first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
        column = np.arange(len(hashes)) - np.repeat(first, np.diff(np.r_[first, len(hashes)]))
        hashes = mix(hashes + column.astype(np.uint64) * _STEP)
    return hashes, text


def dart_signatures(elements: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """``texts`` x ``COORDINATES`` lowest darts. A coordinate that no dart hit (rare) is the same for all."""
    weight = np.bincount(text, minlength=texts)
    need = (DARTS / np.maximum(weight, 1))[text]
    lowest = np.full(texts * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for cell, (low, high) in enumerate(zip(CELLS, CELLS[1:])):
        if low:
            reached = need > low
            elements, text, need = elements[reached], text[reached], need[reached]
        if not len(elements):
            break
        seeds = mix(elements + np.uint64((cell + 1) * int(_STEP) & (1 << 64) - 1))
        numbers = np.searchsorted(dart_numbers(high - low), seeds & LOW, "right")
        hit = np.flatnonzero(numbers)
        numbers = numbers[hit]
        nth = np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers)
        darts = mix(np.repeat(seeds[hit], numbers) + (nth + 1).astype(np.uint64) * _STEP)
        height = low + (high - low) * ((darts >> np.uint64(32)).astype(np.float64) / 2.0 ** 32)
        aim = mix(darts)
        coordinate = (aim >> np.uint64(32)) % np.uint64(COORDINATES)
        values = ((height * 2.0 ** 20).astype(np.uint64) << np.uint64(32)) | (aim & LOW)
        np.minimum.at(lowest, np.repeat(text[hit], numbers) * COORDINATES + coordinate.astype(np.int64), values)
    return lowest.reshape(texts, COORDINATES)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            n = len(chunk.ends)
            elements, text = weighted_elements(chunk)
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, text, mix(elements))
            weight = np.bincount(text, minlength=n)
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            signature = dart_signatures(elements, text, n).reshape(n, BANDS, ROWS)
            for row in range(ROWS):
                bands = mix(bands * _STEP + signature[:, :, row])
            some = weight > 0
            offsets = np.r_[0, np.cumsum(np.where(some, BANDS, 0))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, n), pa.array(mix(sums + weight.astype(np.uint64)).view(np.int64), mask=~some),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[some].ravel().view(np.int64)))],
                names=["doc_id", "content", "bands"])


def _element_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            elements, text = weighted_elements(chunk)
            offsets = np.searchsorted(text, np.arange(len(chunk.ends) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk.ends)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(elements.astype(np.uint32).view(np.int32)))],
                names=["doc_id", "elements"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (``a, b``) whose weighted Jaccard similarity is ``similarity`` or more."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("_b"))
    both = pairs.join(left, "a").where(F.col("_a").isNotNull()).join(right, "b")
    shared = both.where(F.least(F.size("_a"), F.size("_b")) >= similarity * F.greatest(F.size("_a"), F.size("_b"))) \
        .select("a", "b", (F.size("_a") + F.size("_b")).alias("_n"), F.size(F.array_intersect("_a", "_b")).alias("_shared"))
    return shared.where(F.col("_shared") >= similarity * (F.col("_n") - F.col("_shared"))).select("a", "b")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        elements = batch.column(0).flatten().to_numpy().view(np.uint32)
        counts += np.bincount(elements % COUNTERS, minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["counter", "n"])


def rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest elements of each set, one of which any two similar sets share: ``doc_id, size, place, element``.

    All sets are put in one order, rare elements first. The first element that two similar
    sets share has at most ``(1 - similarity) * size`` elements before it in either set.
    """
    table = sets.select("elements").mapInArrow(_counts, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"]] = table["n"]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few sets at a time bound the memory of the numpy temporaries.
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
            sizes = batch.column(1).value_lengths().to_numpy()
            elements = batch.column(1).flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            common = counts[elements.view(np.uint32) % COUNTERS]
            order = np.lexsort((elements, common, row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # An element counted once is in no other set.
            kept = (place <= (1 - similarity) * sizes[row] + 1e-6) & (common[order] > 1)
            row = row[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(sizes[row].astype(np.int32)), pa.array(place[kept].astype(np.int32)),
                 pa.array(elements[order][kept])], names=["doc_id", "size", "place", "element"])

    return sets.select("doc_id", "elements").mapInArrow(rarest, "doc_id long, size int, place int, element int")


def pairs_by_rare_elements(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different classes, among them all that are similar.

    Shared elements follow the first shared one, so its places bound the similarity. For
    a similar pair, one of the two places is within the first ``(1 - s) / (1 + s)`` of its set.
    """
    rare = stored(rare_elements(sets, similarity).join(classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")), "rare-elements")
    early = rare.where(F.col("place") <= (1 - similarity) / (1 + similarity) * F.col("size") + 1e-6)
    x, y = early.alias("x"), rare.alias("y")
    most_shared = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    met = x.join(y, F.expr("x.element = y.element and x.component != y.component")).where(
        most_shared + 1e-6 >= similarity / (1 + similarity) * F.expr("x.size + y.size"))
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node, component``) after further ``links``."""
    return stored(components(classes.where("node != component").select(F.col("component").alias("a"), F.col("node").alias("b"))
                             .unionByName(links)), "classes")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for each row of ``docs``; ``class_id`` is the least id of its class.

    Two documents are linked when the weighted Jaccard similarity of their
    five-word shingles is ``similarity`` or more; classes are what links connect.
    A text of one to four words is a single shingle. Texts without words (null,
    empty, blank) are linked to nothing. Rows with a null id keep a null class.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, content long, bands array<long>"), "sketches")
    some = sketches.where("content is not null and doc_id is not null")
    # Equal contents are one node from here on.
    nodes = stored(some.groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("_n"))
                   .select("content", F.col("_n.doc_id").alias("node"), F.col("_n.bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(
        F.count("*").alias("_count"), F.min("node").alias("least"), F.max("node").alias("most"),
        *[F.min_by("node", F.xxhash64("node", "band", F.lit(k))).alias(f"drawn{k}") for k in range(2)]).where("_count > 1")
    buckets = stored(banded.join(met, "band"), "buckets")
    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(_element_sets, "doc_id long, elements array<int>"), "element-sets")

    first = buckets.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(similar_pairs(first, sets, similarity), "similar")
    classes = stored(components(links), "classes")

    drawn = buckets.select("node", F.explode(F.array("most", "drawn0", "drawn1")).alias("other")).where("node != other") \
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    class_a = classes.select(F.col("node").alias("a"), F.col("component").alias("_ca"))
    class_b = classes.select(F.col("node").alias("b"), F.col("component").alias("_cb"))
    apart = (drawn.join(class_a, "a", "left").join(class_b, "b", "left")
             .where(F.coalesce("_ca", "a") != F.coalesce("_cb", "b")).select("a", "b").join(first, ["a", "b"], "left_anti"))
    more = similar_pairs(apart, sets, similarity)
    final = joined_classes(classes, more)

    # The centres make all pairs of up to three documents.
    large = buckets.where("_count > 3").select("node", "band").join(final, "node", "left").select(
        "node", "band", F.coalesce("component", "node").alias("component"))
    several = large.groupBy("band").agg(F.min("component").alias("_least"), F.max("component").alias("_most")).where("_least != _most")
    open_nodes = stored(large.join(several, "band", "left_semi").select(F.col("node").alias("doc_id")).distinct(), "open-nodes")
    if not open_nodes.isEmpty():
        open_sets = sets.join(open_nodes, "doc_id", "left_semi")
        final = joined_classes(final, similar_pairs(pairs_by_rare_elements(open_sets, final, similarity), sets, similarity))

    named = nodes.select("content", "node").join(final, "node", "left").select(
        "content", F.coalesce("component", "node").alias("class_id"))
    return sketches.select("doc_id", "content").join(named, "content", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))


def duplicate_classes_table(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_classes(read_table(spark, root, "documents"))
