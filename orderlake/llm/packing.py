"""Packing tokenised documents into fixed-length training sequences.

``token_pieces`` tokenises whole texts and cuts only documents longer than a
sequence. ``pack`` then solves one bin-packing problem over piece lengths.
Lengths are whole numbers up to the capacity, so the problem is fully described
by a count per length: a table of at most ``capacity`` rows, whatever the size
of the corpus. The plan is made on that table:

1. Dominance reduction after Martello and Toth: for the longest piece left, a
   small set that holds it and provably dominates every other feasible set is
   fixed for good: the piece alone when nothing fits beside it, a partner that
   fills the sequence exactly, or the longest partner when no two or more pieces
   together use more room.
2. Best-fit decreasing over what remains, on groups of equally filled sequences.

Each piece finds its place by its rank among the pieces of its length; ranks are
counted in salted groups, so a length that many pieces share is spread out.
"""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored
from orderlake.llm.text_arrays import row_slices

CAPACITY = 2048
END_OF_DOCUMENT = 0
RANK_GROUP = 2048

TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Byte-level BPE ids of texts, as little-endian unsigned 32-bit integers.

    ``added`` maps the texts of added tokens to their ids. They are cut out of a text
    first, and what lies between them is encoded as texts of their own. Nothing is
    remembered from one text to the next.
    """

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        import tiktoken

        pairs = [line.split() for line in ranks.splitlines()]
        tokens = {b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=TOKEN_PATTERN, special_tokens={}, mergeable_ranks=tokens)
        self.added = {text: id_.to_bytes(4, "little") for text, id_ in added}
        self.cuts = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")

    def plain(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        found = self.cuts.findall(text)
        if not found:
            return self.plain(text)
        return b"".join(self.plain(part) + self.added.get(token, b"") for part, token in zip(self.cuts.split(text), [*found, ""]))


@lru_cache(1)
def text_encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> TextEncoder:
    return TextEncoder(ranks, added)


def added_tokens(tokenizer_json: str) -> tuple[tuple[str, int], ...]:
    """Text and id of each added token of a tokenizer file in JSON."""
    with open(tokenizer_json, encoding="utf-8") as f:
        return tuple((t["content"], t["id"]) for t in json.load(f)["added_tokens"])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32`` (and ``ids``).

    Each document is its token ids followed by one end-of-document id; a null or
    empty text is that id alone. A document longer than ``capacity`` is cut into
    full pieces, its first piece taking what is left over. ``ids_crc32`` is the
    checksum of a piece's ids as little-endian unsigned 32-bit integers; with
    ``with_ids`` those bytes are returned too. Repeated rows are packed repeatedly.
    ``tokenizer_file`` holds a byte-level BPE vocabulary, a line of base64 token and
    rank each. If a JSON file of the same name lies beside it, the added tokens it
    lists are found in texts too, as the tokenizers library does.
    """
    with open(tokenizer_file, "rb") as f:
        ranks = f.read()
    beside = os.path.splitext(tokenizer_file)[0] + ".json"
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added_tokens(beside) if os.path.exists(beside) else ()))
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(*shared.value)
        for batch in batches:
            for part in row_slices(batch, 1):
                out: list[list] = [[], [], [], [], [], []]
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder(text or "") + end
                    n = len(ids) // 4
                    stop = n - (n - 1) // capacity * capacity
                    start = piece = 0
                    while start < n:
                        own = ids[4 * start:4 * stop]
                        for column, value in zip(out, (doc_id, piece, start, stop - start, crc32(own), own)):
                            column.append(value)
                        start, stop, piece = stop, stop + capacity, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
                columns = [pa.array(c, k) for c, k in zip(out, kinds)]
                yield pa.RecordBatch.from_arrays(columns[:5 + with_ids], names=list(names[:5 + with_ids]))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def dominating_partner(length: int, counts: dict[int, int], lengths: list[int], room: int) -> int | None:
    """The partner whose set with ``length`` dominates all others; 0: alone; None: no such proof.

    ``lengths`` are the lengths with pieces left, ascending, the piece at hand taken out.
    """
    fitting = lengths[:bisect_left(lengths, room + 1)]
    if not fitting:
        return 0
    best, least = fitting[-1], fitting[0]
    second = least if counts[least] > 1 else fitting[1] if len(fitting) > 1 else room + 1
    if best == room or least + second > room:
        return best
    if 3 * least <= room:
        return None
    for one in fitting:
        other = fitting[max(0, bisect_left(fitting, room - one + 1) - 1)]
        if one + other <= room and one + other > best and (one != other or counts[one] > 1):
            return None
    return best


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: ``(length, first rank, number, first sequence, offset)``.

    Pieces of ``length`` with ranks from ``first rank`` on go, one each, to
    ``number`` consecutive sequences at ``offset``.
    """
    counts = {k: v for k, v in histogram.items() if v > 0}
    lengths = sorted(counts)
    used = dict.fromkeys(counts, 0)
    places: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], number, sequence, offset))
        used[length] += number
        counts[length] -= number
        if not counts[length]:
            lengths.remove(length)

    for length in sorted(counts, reverse=True):
        while counts[length]:
            counts[length] -= 1
            if not counts[length]:
                lengths.remove(length)
            partner = dominating_partner(length, counts, lengths, capacity - length)
            counts[length] += 1
            if counts[length] == 1:
                insort(lengths, length)
            if partner is None:
                break
            if partner == length:
                number = counts[length] // 2
            elif partner:
                number = min(counts[length], counts[partner])
            else:
                number = counts[length]
            place(length, number, sequences, 0)
            if partner:
                place(partner, number, sequences, length)
            sequences += number

    # Groups of equally filled sequences, by the room left in each.
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                sequence, number = room[left].pop()
                if not room[left]:
                    rooms.pop(at)
                if number > counts[length]:
                    room[left].append((sequence + counts[length], number - counts[length]))
                    if len(room[left]) == 1:
                        insort(rooms, left)
                    number = counts[length]
            else:
                # New sequences for no more pieces than would each fill one.
                left, sequence = capacity, sequences
                number = -(-counts[length] // (capacity // length))
                sequences += number
            place(length, number, sequence, capacity - left)
            left -= length
            if left:
                if not room.setdefault(left, []):
                    insort(rooms, left)
                room[left].append((sequence, number))
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored ``pieces``; sequences have no gaps.

    ``pieces`` needs ``doc_id, piece, length`` with lengths from 1 to ``capacity``
    and is read three times, so pass a stored table. Other columns are kept.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = packing_plan(histogram, capacity)
    # Both tables are bounded by the capacity, not by the number of documents.
    salts = F.broadcast(spark.createDataFrame(
        [(k, -(-n // RANK_GROUP)) for k, n in histogram.items()], "length long, _salts long"))
    table = F.broadcast(spark.createDataFrame(
        places, "_length long, _from long, _number long, _sequence long, offset long"))
    salted = pieces.join(salts, "length").withColumn("_salt", F.expr("pmod(xxhash64(doc_id, piece), _salts)"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = (salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
             .select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    ranks = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("_rank", F.row_number().over(ranks) - 1).join(bases, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")))
    placed = ranked.join(table, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_from") + F.col("_number")))
    return placed.select(*[F.col(c) for c in pieces.columns],
                         (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(stored(token_pieces(docs, path, capacity), "pieces"), capacity)


def packed_documents_table(spark: SparkSession, root: str) -> DataFrame:
    return packed_documents(read_table(spark, root, "documents"))
