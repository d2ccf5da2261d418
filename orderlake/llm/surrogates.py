"""Personal data replaced by surrogates of the same kind and format.

A surrogate is a keyed permutation of the original within its format: digits stay
digits, letters stay letters of their script and case, card numbers keep a valid
check digit, first names stay names of their gender. A permutation never gives two
originals one surrogate, leaves none as it was, and always gives one original the
same, in every document, without a shared table. Results outside their kind (an
invalid card number, a listed name for an unlisted one) are passed over, which
keeps the permutation free of collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import read_table
from orderlake.llm.text_arrays import row_slices

DIGITS = "0123456789"
# Letters change only within their group, which keeps script, case and, in Latin, vowels.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
           "çñßšžýæøåœ", "ÇÑŠŽÝÆØÅŒ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ"]
# First and last letter of scripts without case: Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Hangul, Han.
SCRIPTS = ["את", "ؠي", "अह", "กฮ", "ぁゖ", "ァヺ", "가힣", "一鿿"]
LETTERS += ["".join(map(chr, range(ord(a), ord(b) + 1))) for a, b in SCRIPTS]
SYMBOLS = "!#$%&*+,-./:;<=>?@^_|~"
FEMALE = ["Alice", "Anna", "Clara", "Elena", "Emma", "Greta", "Julia", "Laura", "Maria", "Nina", "Olivia", "Sarah", "Sofia", "Vera"]
MALE = ["Adam", "Anton", "Carlos", "David", "Felix", "Hugo", "James", "John", "Lucas", "Martin", "Oscar", "Paul", "Peter", "Thomas"]
ROUNDS = 6

ENTITIES = re.compile(r"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<aws_key>\bAKIA[A-Z0-9]{16}\b)
  | (?i:password|token|secret|api[_-]?key)["']?[ \t]*(?::=|=>|[=:])[ \t]*["']?
    (?P<secret>(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|[^\s"']{6,})
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<![\w(])\(\d{3}\)\ ?\d{3}-\d{4}(?!\d))
  | (?P<national_id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d))
""", re.VERBOSE)
TITLES = ["Mrs", "Mr", "Ms", "Miss", "Herr", "Herrn", "Frau", "Mme", "Madame", "Mlle", "Mademoiselle", "Monsieur",
          "Señorita", "Señora", "Señor", "Srta", "Sra", "Sr", "Dra", "Dr", "Doctor", "Professor", "Prof"]
TITLE = rf"(?:{'|'.join(TITLES)})\b"
NAMES = re.compile(rf"\b{TITLE}\.?\s+(?!{TITLE})([^\W\d_]{{2,}})(?:\s+(?!{TITLE})([^\W\d_]{{2,}}))?")
HEX = re.compile("[0-9a-f]+")
HINT = re.compile(r"[\d@]")
# Entities without a digit or an @ hold one of these, in any case.
MARKS = ("akia", "password", "token", "secret", "api")


class Permutation:
    """Keyed permutations of strings that keep each character in its alphabet.

    The key puts all strings of one format in a secret order, by the turns of a
    Feistel network, and each string becomes the next one in that order that
    ``fits``. So no string stays itself unless it is the only one that fits.
    """

    def __init__(self, key: bytes, alphabets: list[str]):
        self.key = key
        self.at = {c: (a, i) for a in alphabets for i, c in enumerate(a)}

    def turns(self, values: list[int], sizes: list[int], seed: str, back: bool) -> None:
        for turn in sorted(range(ROUNDS), reverse=back):
            moved, fixed = turn % 2, values[1 - turn % 2::2]
            whole = f"{seed}\0{turn}\0{fixed}".encode()
            stream = b""
            for k, n in enumerate(range(moved, len(values), 2)):
                if k % 16 == 0:
                    stream = blake2b(whole + (k // 16).to_bytes(4, "little"), key=self.key).digest()
                shift = int.from_bytes(stream[4 * (k % 16):4 * (k % 16) + 4], "little")
                values[n] = (values[n] + (-shift if back else shift)) % sizes[n]

    def __call__(self, text: str, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        places = [(i, *self.at[c]) for i, c in enumerate(text) if c in self.at]
        if not places:
            return text
        out, sizes = list(text), [len(a) for _, a, _ in places]
        seed = f"{kind}\0{''.join(chr(0) if c in self.at else c for c in text)}\0{[a[0] for _, a, _ in places]}"
        rank = [v for _, _, v in places]
        self.turns(rank, sizes, seed, back=False)
        while True:
            for n, size in enumerate(sizes):
                rank[n] = (rank[n] + 1) % size
                if rank[n]:
                    break
            values = rank.copy()
            self.turns(values, sizes, seed, back=True)
            for (i, alphabet, _), value in zip(places, values):
                out[i] = alphabet[value]
            if fits("".join(out)):
                return "".join(out)


def valid_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def valid_ip(text: str) -> bool:
    return all(len(p) == len(str(int(p))) and int(p) < 256 for p in text.split("."))


class Surrogates:
    def __init__(self, key: bytes):
        self.digits = Permutation(key, [DIGITS])
        self.hex = Permutation(key, ["0123456789abcdef"])
        self.code = Permutation(key, ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
        self.words = Permutation(key, [DIGITS, *LETTERS])
        self.secrets = Permutation(key, [DIGITS, *LETTERS, SYMBOLS])
        self.listed = {frozenset(pool): sorted(pool, key=lambda n: blake2b(n.encode(), key=key).digest()) for pool in (FEMALE, MALE)}

    def entity(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.rpartition("@")
            hosts, _, top = domain.rpartition(".")
            # The reserved top-level domain keeps surrogates from reaching anybody.
            return f"{self.words(local, 'local')}@{self.words(hosts, 'host')}.{top}.example"
        if kind == "aws_key":
            return "AKIA" + self.code(text[4:], kind)
        if kind == "secret":
            known = ENTITIES.fullmatch(text)
            if known and known.lastgroup in ("email", "aws_key"):
                return self.entity(known.lastgroup, text)
            if HEX.fullmatch(text):
                return self.hex(text, kind)
            new = self.secrets(text, kind, lambda t: not HEX.fullmatch(t))
            # Text with nothing to move becomes a digest.
            return new if new != text else blake2b(text.encode("utf-8", "surrogatepass"), key=self.words.key).hexdigest()
        if kind == "ip":
            return self.digits(text, kind, valid_ip)
        if kind == "card":
            return text[0] + self.digits(text[1:], kind, lambda t: valid_card(text[0] + t)) if valid_card(text) else text
        if kind == "phone" and text[0] == "+":
            code = re.match(r"\+\d{1,3}?(?=[ .(-])|\+\d", text)[0]
            return code + self.digits(text[len(code):], kind)
        return self.digits(text, kind)

    def name(self, name: str) -> str:
        """A listed name of the same gender, or other letters before the same ending, which often marks gender."""
        for pool in (FEMALE, MALE):
            if name in pool:
                ring = self.listed[frozenset(pool)]
                return ring[(ring.index(name) + 1) % len(ring)]
        end = name[-1] if name[0].isupper() else ""
        return self.words(name[:len(name) - len(end)], "name" + end, lambda t: t + end not in FEMALE + MALE) + end

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates and the number of entities replaced."""
        found = 0

        def entity(m: re.Match) -> str:
            nonlocal found
            old = m[m.lastgroup]
            new = self.entity(m.lastgroup, old)
            found += new != old
            # Only a secret has text before it in the match: its key name.
            return m[0].removesuffix(old) + new

        folded = text.casefold()
        if HINT.search(text) or any(mark in folded for mark in MARKS):
            text = ENTITIES.sub(entity, text)
        if not any(title in text for title in TITLES):
            return text, found
        names = {n: self.name(n) for m in NAMES.finditer(text) if not m[1][0].islower() for n in m.groups() if n and not n[0].islower()}
        if not names:
            return text, found
        # Names known from a title are replaced wherever the text has them, with a title or without.
        one = rf"\b(?:{'|'.join(names)})\b"
        text, people = re.subn(rf"{one}(?:\s+{one})*", lambda m: re.sub(r"\w+", lambda n: names[n[0]], m[0]), text)
        return text, found + people


@lru_cache(4)
def surrogates(key: bytes) -> Surrogates:
    return Surrogates(key)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``n_replaced``.

    Finds e-mail and IP addresses, phone and card numbers, national ids, access
    keys and secrets, and all mentions of names that follow a title somewhere in the text. Keep ``key`` secret: with it the
    originals could be searched for. Null texts stay null; other columns stay as they are.
    """
    secret = blake2b(key.encode()).digest()

    kept = [c for c in docs.columns if c != "n_replaced"]
    at = kept.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, at):
                done = [(None, 0) if t is None else surrogates(secret).replace(t) for t in part.column(at).to_pylist()]
                texts, counts = pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns[:at], texts, *part.columns[at + 1:], counts], [*kept, "n_replaced"])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("n_replaced")).schema
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(replace, schema)


def with_surrogates_table(spark: SparkSession, root: str, key: str = "orderlake") -> DataFrame:
    """All documents with surrogates; production runs pass a key of their own."""
    return with_surrogates(read_table(spark, root, "documents"), key).select("doc_id", "text", "n_replaced")
