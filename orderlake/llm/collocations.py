"""The strongest word collocations of each language, by best-first branch and bound.

A phrase of ``a`` occurrences scores ``1000 * a * n / (l * r)`` at its weakest cut into
parts with ``l`` and ``r`` occurrences, ``n`` being the words of the language. No part
occurs less often than the phrase, so a phrase scores at most ``1000 * n / f`` for the
count ``f`` of any part it begins or ends with. That bounds everything that can grow
from a part. Parts are opened in the order of their bounds: a round counts all phrases
that grow from parts with a bound of at least ``level``, to the left and right, word by
word. After it every phrase that scores ``level`` or more is known with the counts of
all its parts. A language is settled once its list is full of such phrases; for the
others the level falls to the last score of the list so far, which the next round
settles, or to zero where the list is not full.

Common words have low bounds, so the phrases of the most common words, which are most
of a text, are counted only where the list needs them.

Texts are stored once as numbered words, words too rare for any phrase left out. Open
parts are named to the counting tasks by a bitmap of fixed size: more parts than it can
tell apart mean more rows to count, never other results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored
from orderlake.llm.text_arrays import SpanHasher, TextChunk, Words, mix, text_chunks, words_of

MIN_COUNT = 100
MAX_WORDS = 5
LIST_LENGTH = 2000
# The first round opens parts that occur up to this many times the least count.
FIRST_REACH = 16

# Words end at space and tab, pieces of text at punctuation and line ends.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[9, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLOT_BITS = 27
WORD_BYTES = 8
# These bound the memory of a task, however long texts are: the words in a row, unless no
# break is near, the bytes of rows counted at a time, and the phrases in a batch it returns.
ROW_WORDS = 64
ROW_CHUNK_BYTES = 6 << 20
BATCH_ROWS = 1 << 15
COUNTS = "lang string, id long, key binary, f long"


def numbered_words(batch: pa.RecordBatch) -> Iterator[tuple[TextChunk, Words, np.ndarray]]:
    """Chunks of a batch (``text, lang``) in lower case, their words, and a 64-bit hash of language and word for each."""
    langs = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in batch.column(1).to_pylist()], np.uint64)
    for chunk in text_chunks(batch.column(0)):
        chunk.data = LOWER[chunk.data]
        words = words_of(chunk, SEPARATORS)
        numbers = mix(SpanHasher(chunk.data)(words.starts, words.ends) + langs[chunk.first + words.text])
        yield chunk, words, numbers


def word_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at ``starts`` to ``ends`` as an Arrow column."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.string())


def keys_of(*columns: np.ndarray) -> pa.Array:
    """Rows of word numbers as bytes."""
    rows = np.ascontiguousarray(np.stack(columns, 1))
    return pa.Array.from_buffers(pa.binary(8 * len(columns)), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def signed(ids: np.ndarray) -> pa.Array:
    return pa.array(ids.view(np.int64))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, id, key, word, f`` of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, numbers in numbered_words(batch):
                own, at, f = np.unique(numbers, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(chunk.first + words.text[at])), signed(mix(own + np.uint64(1))), keys_of(own),
                     word_strings(chunk.data, words.starts[at], words.ends[at]), pa.array(f)], ["lang", "id", "key", "word", "f"])

    return (texts.mapInArrow(count, "lang string, id long, key binary, word string, f long")
            .groupBy("lang", "id", "key", "word").agg(F.sum("f").alias("f")))


def bitmap(ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The used 64-bit parts of a bitmap over the first bits of ``id`` and their places."""
    slot = F.shiftrightunsigned("id", 64 - SLOT_BITS)
    bits = ids.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - SLOT_BITS}) & 63 as int))")).alias("bits"))
    found = bits.toArrow()  # at most 2 ** (SLOT_BITS - 6) rows
    return found.column("place").to_numpy().astype(np.int64), found.column("bits").to_numpy().astype(np.int64).view(np.uint64)


def reader(places: np.ndarray, bits: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells which ids a bitmap may hold."""
    full = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    full[places] = bits

    def holds(ids: np.ndarray) -> np.ndarray:
        slots = ids >> np.uint64(64 - SLOT_BITS)
        return (full[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    return holds


def word_rows(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lang, words``: texts as word numbers, a 0 where a piece ends or rare words stood, long texts in several rows."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(frequent))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = reader(*shared.value)
        for batch in batches:
            for chunk, words, numbers in numbered_words(batch):
                if not len(numbers):
                    continue
                breaks = np.r_[0, np.cumsum(BREAKS[chunk.data])]
                new_text = np.r_[True, words.text[1:] != words.text[:-1]]
                new_piece = new_text | np.r_[True, breaks[words.starts[1:]] > breaks[words.ends[:-1]]]
                numbers[~holds(mix(numbers + np.uint64(1)))] = 0
                places = np.arange(len(numbers)) + np.cumsum(new_piece)
                full = np.zeros(places[-1] + 1, np.uint64)
                full[places] = numbers
                # Of neighbouring zeros the first stays; each text starts at one.
                kept = np.r_[True, (full[1:] != 0) | (full[:-1] != 0)]
                starts = np.cumsum(kept)[places[new_text] - 1] - 1
                row = full[kept]
                # No phrase passes a zero, so a row may start at any.
                zeros = np.flatnonzero(row == 0)
                cuts = np.union1d(starts, zeros[np.r_[True, np.diff(zeros // ROW_WORDS) > 0]])
                text = words.text[new_text][np.searchsorted(starts, cuts, "right") - 1]
                out = row.tobytes()
                parts = [out[8 * a:8 * b] for a, b in zip(cuts, [*cuts[1:], len(row)])]
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(chunk.first + text)), pa.array(parts, pa.binary())], ["lang", "words"])

    return texts.mapInArrow(number, "lang string, words binary")


def counted_phrases(words: np.ndarray, size: int, holds: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, one place and the count of each phrase of ``size`` words that begins or ends with an open part."""
    spans = SpanHasher(words, words)
    at = np.arange(len(words) - size + 2)
    is_open = holds(spans(at, at + size - 1))
    whole = reduce(np.logical_and, [words[j:len(words) - size + 1 + j] != 0 for j in range(size)])
    at = np.flatnonzero(whole & (is_open[:-1] | is_open[1:]))
    ids, first, f = np.unique(spans(at, at + size), return_index=True, return_counts=True)
    return ids, at[first], f


def phrase_rows(batches: Iterator[pa.RecordBatch], size: int, holds: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``lang, id, key, f`` of the phrases in ``lang, words`` that :func:`counted_phrases` finds, in batches of bounded size."""
    for batch in batches:
        for chunk in text_chunks(batch.column(1), ROW_CHUNK_BYTES):
            words = np.frombuffer(chunk.data, np.uint64)
            if len(words) < size:
                continue
            ids, places, counts = counted_phrases(words, size, holds)
            for k in range(0, len(ids), BATCH_ROWS):
                at = places[k:k + BATCH_ROWS]
                text = np.searchsorted(chunk.ends, 8 * at, "right")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(chunk.first + text)), signed(ids[k:k + BATCH_ROWS]),
                     keys_of(*[words[at + j] for j in range(size)]), pa.array(counts[k:k + BATCH_ROWS])], ["lang", "id", "key", "f"])


def grown(rows: DataFrame, open_parts: DataFrame, size: int) -> DataFrame:
    """Counts of all phrases of ``size`` words that begin or end with one of ``open_parts``, one word shorter."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(open_parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return phrase_rows(batches, size, reader(*shared.value))

    counts = rows.mapInArrow(count, COUNTS).groupBy("lang", "id", "key").agg(F.sum("f").alias("f"))
    return counts.where(F.col("f") >= MIN_COUNT)


def first_words(key: str, size: int) -> str:
    return f"substring({key}, 1, {WORD_BYTES * size})"


def last_words(key: str, size: int) -> str:
    return f"substring({key}, -{WORD_BYTES * size})"


def scored(known: dict[int, DataFrame], langs: DataFrame) -> DataFrame:
    """Phrases with known counts of all parts that no longer phrase makes needless: ``lang, key, a, l, r, n, score, bound``."""
    parts = known[1].select("key", "f", F.expr("cast(array() as array<long>)").alias("heads"), F.expr("cast(array() as array<long>)").alias("tails"))
    found = []
    for size in range(2, MAX_WORDS + 1):
        head = parts.select(F.col("key").alias("_head"), F.concat("heads", F.array("f")).alias("heads"))
        tail = parts.select(F.col("key").alias("_tail"), F.concat("tails", F.array("f")).alias("tails"))
        own = known[size].select("lang", "key", "f", F.expr(first_words("key", size - 1)).alias("_head"), F.expr(last_words("key", size - 1)).alias("_tail"))
        parts = stored(own.join(head, "_head", "left").join(tail, "_tail", "left").drop("_head", "_tail"), "phrase-parts")
        phrases = parts.where("heads is not null and tails is not null")
        if size < MAX_WORDS:
            longer = known[size + 1]
            around = longer.select(F.expr(first_words("key", size)).alias("key"), "f").unionByName(
                longer.select(F.expr(last_words("key", size)).alias("key"), "f"))
            phrases = phrases.join(around.groupBy("key").agg(F.max("f").alias("_f")), "key", "left").where("_f is null or _f < f").drop("_f")
        found.append(phrases)
    exact = "decimal(19,0)"
    cuts = F.expr(f"""transform(heads, (l, i) -> struct(
        cast(1000 * f as {exact}) * cast(n as {exact}) div (cast(l as {exact}) * cast(get(tails, size(heads) - 1 - i) as {exact})) as score,
        i, l, get(tails, size(heads) - 1 - i) as r))""")
    least = reduce(DataFrame.unionByName, found).join(langs, "lang").withColumn("cut", F.array_min(cuts))
    return least.select("lang", "key", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score", F.expr("1000 * n div f").alias("bound"))


def collocations(docs: DataFrame) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the 2000 best phrases of each language in ``docs``.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line ends; words
    are parted by spaces and tabs. Phrases have two to five words of one piece and occur
    ``a`` times, at least 100. A phrase that a longer one contains at every occurrence is
    left out. ``l`` and ``r`` are the counts of the parts at the lowest-scoring cut, the
    first of equals. Equal scores are ordered by ``a``, then by phrase. A null language is
    ``und``; null texts hold no words; repeated rows count repeatedly.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = stored(words.where(F.col("f") >= MIN_COUNT), "frequent-words")
    rows = stored(word_rows(texts, frequent), "word-rows")
    known = {1: frequent.select("lang", "id", "key", "f", F.lit(0).alias("round"))}
    known |= dict.fromkeys(range(2, MAX_WORDS + 1), known[1].where("false"))
    # Parts with a bound from ``level`` up to ``above`` are opened next; a settled language has no level.
    langs = stored(totals.withColumn("level", F.expr(f"1000 * n div {FIRST_REACH * MIN_COUNT}")).withColumn("above", F.expr("1000 * n + 1")), "levels")
    turn = 0
    while True:
        turn += 1
        for size in range(2, MAX_WORDS + 1):
            bound = F.expr("1000 * n div f")
            parts = known[size - 1].join(langs, "lang").where(bound >= F.col("level"))
            fresh = parts.where((bound < F.col("above")) | (F.col("round") == turn))
            more = grown(rows, fresh, size).withColumn("round", F.lit(turn))
            known[size] = stored(known[size].unionByName(more).groupBy("lang", "id", "key").agg(
                F.max("f").alias("f"), F.min("round").alias("round")), "phrases")
        best = scored(known, langs.select("lang", "n"))
        # Only phrases whose own parts are open are known to stand in no longer one.
        opened = langs.select("lang", F.least("level", "above").alias("_open"))
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
        best = stored(best.join(opened, "lang").where("bound >= _open").drop("_open", "bound").withColumn("place", place)
                      .where(F.col("place") <= LIST_LENGTH), "best-phrases")
        lists = best.groupBy("lang").agg(F.count("*").alias("_found"), F.min("score").alias("_last"))
        full = F.coalesce("_found", F.lit(0)) >= LIST_LENGTH
        settled = (F.col("level") == 0) | (full & (F.col("_last") >= F.col("level")))
        after = langs.join(lists, "lang", "left").select(
            "lang", "n", F.when(F.col("level").isNotNull() & ~settled, F.when(full, F.col("_last")).otherwise(0)).alias("level"),
            F.least("level", "above").alias("above"))
        langs = stored(after, "levels")
        if langs.where("level is not null").isEmpty():
            break
    spelled = best.select("lang", "key", F.posexplode(F.expr(
        f"transform(sequence(0, octet_length(key) div {WORD_BYTES} - 1), i -> substring(key, cast({WORD_BYTES} * i + 1 as int), {WORD_BYTES}))")).alias("i", "_word"))
    phrases = (spelled.join(frequent.select(F.col("key").alias("_word"), "word"), "_word").groupBy("lang", "key")
               .agg(F.expr("array_join(transform(array_sort(collect_list(struct(i, word))), x -> x.word), ' ')").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(phrases, ["lang", "key"]).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= LIST_LENGTH)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_table(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read_table(spark, root, "documents"))
