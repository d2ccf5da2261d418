"""Main text of web pages, by deducing the template that the pages of a host share.

A page is a sequence of tokens: elements, told apart by the path of elements and
class names that leads to them, and pieces of text in them. Over the different pages
of a host each token has an occurrence vector, its number of occurrences per page.
Tokens with equal vectors form a class, made by one part of the page template. The
classes nest as their elements do. Text in the class of its own element is as fixed as
that element, so it belongs to the template: a notice, a heading of a menu, a footer.
What is left are the slots that pages fill. Slots filled with links are lists of
links, not text.

Where HTML itself names the purpose of an element (``nav``, ``footer``, a class called
``comments``), that settles what its slots hold, also on hosts with a single page.
Inside ``main`` or ``article``, slots of links count as text.

Vectors are compared by a checksum that tasks add up, so no host's pages meet in one
task, and a host's template is as small as a page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored
from orderlake.llm.text_arrays import row_slices

# A host tells its template from this many different pages on.
MIN_PAGES = 4
# Share of a host's pages that have a token of the template, and that have a slot worth judging.
FIXED_SHARE = 0.9
SLOT_SHARE = 0.1

MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)
    |(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z))""", re.VERBOSE | re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is no markup; it ends at their end tag only.
RAW = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "iframe", "noscript", "xmp")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())
# An open element of the key ends where one of its values begins.
ENDS_AT = {"p": set("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()),
           "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
           "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
# Those ends do not reach beyond these.
SCOPES = set("html body table ul ol dl select div article section main td th".split())
REGIONS = {"main", "article", "articlebody"}
# Elements, roles and words of class names that tell boilerplate. An article inside the second kind is still one.
NEVER_TEXT = set("""head title nav footer aside dialog template script style noscript iframe textarea xmp svg canvas object select button
    navigation contentinfo complementary comment comments disqus replies""".split())
SELDOM_TEXT = set("""form header banner search ad ads advert advertisement sponsor sponsored promo sidebar menu navbar breadcrumb
    breadcrumbs pagination cookie cookies consent notice popup modal newsletter subscribe share sharing social related recommended
    login signup widget""".split())


@dataclass(slots=True)
class Element:
    name: str
    path: int
    never: bool
    seldom: bool
    region: bool


@dataclass(slots=True)
class Piece:
    """Text between two tags, or a break between blocks (``text`` is one space, ``element`` None)."""

    text: str
    element: Element | None
    link: bool


def number(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def opened(name: str, attributes: str, parent: Element) -> Element:
    """The element that a start tag opens inside ``parent``."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)} if attributes else {}
    purposes = {name, named.get("role", "").lower(), named.get("itemprop", "").lower()}
    words = {w.lower() for key in ("class", "id") for w in WORD.findall(named.get(key, ""))} if name not in ("html", "body") else set()
    region = bool(purposes & REGIONS)
    told = purposes | words
    seldom = bool(told & SELDOM_TEXT) and not (name == "header" and parent.region and not words & SELDOM_TEXT)
    never = parent.never or bool(told & NEVER_TEXT)
    # Longer numbers count things (``post-1234``); they do not tell parts of a page apart.
    label = re.sub(r"\d{2,}", "0", f"{named.get('class', '')} {named.get('id', '')}")
    # Text in an inline element fills the slot of the block around it.
    return Element(name, parent.path if name in INLINE else number(parent.path, name, label), never, seldom or (parent.seldom and not region),
                   region or parent.region)


def pieces(html: str) -> tuple[list[Piece], Counter]:
    """The texts of a page in order, and how often each element occurs, as ``(path, path of the parent)``."""
    stack = [Element("", 0, False, False, False)]
    found: list[Piece] = []
    elements: Counter = Counter()
    at, link = 0, False

    def text(end: int) -> None:
        if at < end:
            found.append(Piece(unescape(html[at:end]), stack[-1], link))

    while m := MARKUP.search(html, at):
        text(m.start())
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            found.append(Piece(" ", None, False))
        if name == "a":
            link = not m["end"]
        if m["end"]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if place:
                del stack[place:]
            continue
        for i in range(len(stack) - 1, 0, -1):
            if name in ENDS_AT.get(stack[i].name, ()):
                del stack[i:]
                break
            if stack[i].name in SCOPES:
                break
        if name in VOID:
            continue
        element = opened(name, m["attributes"], stack[-1])
        if name not in INLINE:
            elements[element.path, stack[-1].path] += 1
        if name in RAW:
            end = RAW[name].search(html, at)
            at = end.start() if end else len(html)
        stack.append(element)
    text(len(html))
    return found, elements


def page_tokens(html: str) -> list[dict]:
    """Tokens of a page that may be text: ``token, parent, fixed_text, n, chars, links``."""
    found, elements = pieces(html)
    texts: Counter = Counter()
    chars: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for p in found:
        if p.element and not p.element.never and (content := " ".join(p.text.split())):
            texts[number(p.element.path, content), p.element.path] += 1
            chars[p.element.path][0] += len(content)
            chars[p.element.path][1] += len(content) * p.link
    rows = [(token, parent, False, n, *chars.get(token, (0, 0))) for (token, parent), n in elements.items()]
    rows += [(token, parent, True, n, 0, 0) for (token, parent), n in texts.items()]
    return [dict(zip(("token", "parent", "is_text", "n", "chars", "links"), r)) for r in rows]


def host_template(rows: pd.DataFrame) -> pd.DataFrame:
    """The fixed texts and the slots of links of one host, from its frequent tokens.

    Goes down from the outermost elements, so a class counts only inside classes that count.
    """
    pages = rows["pages"].iloc[0]
    frequent = rows[rows["on_pages"] >= FIXED_SHARE * pages] if pages >= MIN_PAGES else rows[:0]
    elements = {t: (p, v) for t, p, v in frequent.loc[~frequent["is_text"], ["token", "parent", "vector"]].itertuples(index=False)}
    inside, level = {0}, {0}
    while level := {t for t, (parent, _) in elements.items() if parent in level} - inside:
        inside |= level
    texts = frequent[frequent["is_text"]]
    fixed = [t for t, p, v in texts[["token", "parent", "vector"]].itertuples(index=False) if p in inside and p in elements and elements[p][1] == v]
    lists = rows.loc[~rows["is_text"] & (2 * rows["links"] > rows["chars"]), "token"].tolist()
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "fixed": [fixed], "lists": [lists]})


TOKENS = "array<struct<token: long, parent: long, is_text: boolean, n: int, chars: long, links: long>>"


def templates(pages: DataFrame) -> DataFrame:
    """``host, fixed, lists``: the template of each host of ``pages`` (``host, html``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("token", pa.int64()), ("parent", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int32()),
                                   ("chars", pa.int64()), ("links", pa.int64())]))
        for batch in batches:
            for part in row_slices(batch, 1):
                tokens = [page_tokens(h or "") for h in part.column(1).to_pylist()]
                page = [number(*sorted(t["token"] for t in own if t["is_text"])) for own in tokens]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(page, pa.int64()), pa.array(tokens, kind)], ["host", "page", "tokens"])

    read_pages = pages.where("host is not null").select("host", "html").mapInArrow(read, f"host string, page long, tokens {TOKENS}")
    # Copies of a page say nothing about the template, so each text counts once.
    different = stored(read_pages.groupBy("host", "page").agg(F.first("tokens").alias("tokens")), "page-tokens")
    sizes = stored(different.groupBy("host").agg(F.count("*").alias("pages")), "host-pages")
    tokens = different.select("host", "page", F.explode("tokens").alias("t")).select("host", "page", "t.*")
    vectors = tokens.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("on_pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    # At most 1 / SLOT_SHARE times the tokens of a page are left for a host.
    frequent = stored(vectors.join(sizes, "host").where(F.col("on_pages") >= SLOT_SHARE * F.col("pages")), "host-tokens")
    return frequent.groupBy("host").applyInPandas(host_template, "host string, fixed array<long>, lists array<long>")


def main_text(html: str, fixed: set[int], lists: set[int]) -> str:
    """The text in the slots of a page, white space turned into single spaces."""
    found, _ = pieces(html)
    kept = [p for p in found if p.element is None or not (p.element.never or p.element.seldom)]
    whole = any(p.element and p.element.region and p.text.strip() for p in kept)
    out = []
    for p in kept:
        if p.element is None:
            out.append(p.text)
        elif whole and not p.element.region or not whole and p.element.path in lists:
            continue
        elif not fixed or number(p.element.path, " ".join(p.text.split())) not in fixed:
            out.append(p.text)
    return " ".join("".join(out).split())


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` is the main text of the whole page with character references decoded, blocks
    and white space parted by single spaces; it is empty where a page has none, also for a
    null page. A page without a host in its address is read without a template. Repeated
    rows give repeated rows.
    """
    hosted = pages.select("page_id", "url", "html", F.expr("lower(try_parse_url(url, 'HOST'))").alias("host"))
    known = stored(templates(hosted), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 2):
                html, fixed, lists = (part.column(i).to_pylist() for i in (2, 3, 4))
                texts = [main_text(h or "", set(f or ()), set(s or ())) for h, f, s in zip(html, fixed, lists)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    joined = hosted.join(known, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "fixed", "lists")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts_table(spark: SparkSession, root: str) -> DataFrame:
    return page_texts(read_table(spark, root, "pages"))
