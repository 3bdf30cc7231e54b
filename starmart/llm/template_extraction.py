"""Extracts the main text of web pages with templates deduced from the pages of each host.

Pages of a host come from a few templates. A tag's path in the page is a token, and the pages in which it
occurs, with how often, are its occurrence vector. Tokens with equal vectors over all pages of a host form an
equivalence class, because the template puts them there together. Each container of a class is a slot, which
pages fill with text of their own and with the classes nested in it. Slots with much text that is neither linked
nor the same on all pages hold the articles, and their common container is returned. Where a slot holds nothing
but nested classes, as the body does on a host with several templates, each of these is a template of its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Tags that hold other blocks, and so make up a page's structure.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table tbody thead tr td th figure details dialog fieldset menu".split())

#: Tags that end a block of text besides those.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre hr figcaption caption summary address legend option".split())

#: Tags whose text is never an article's.
ASIDE_TAGS = frozenset("nav footer aside menu dialog".split())

#: Containers that seldom hold an article's text, by tag or by words in their class, id or role. They are marked
#: in their paths, and left out where they lie inside the article's container, not where they hold it.
ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split())

#: Tags that are never marked, and words that tell that a name describes a page's state, as in has-sidebar.
FRAMES = frozenset("html body main article".split())
STATES = frozenset("closed disabled enabled has no off on open with without".split())
MARK = "!"

#: A marked container with over so many times the text of all that is not marked holds the articles itself.
MARKED_SHARE = 20

#: A slot holds article text if it has at least one part in so many of the text of the largest slot.
LEAST_SHARE = 10

#: Containers inside each other that a path tells apart. Deeper ones count as beside each other, as in browsers.
DEPTH = 512

_ARTICLE = re.compile(r"/(?:article|main)(?:\.[^/]*)?$")
_PRIME = (1 << 31) - 1


def read_blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """Each block of text of a page with the path of its container and the number of its linked characters.

    An empty text tells that a container starts. Blocks inside tags that never hold an article are left out.
    """
    path: list[tuple[str, str, bool]] = [("", "", False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text and not path[-1][2]:
            yield path[-1][1], text, min(linked, len(text))
        linked = 0

    yield "", "", 0
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            parts.append(html[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in CONTAINERS:
            yield from block()
            if tag[2]:
                while opened[name]:
                    closed = path.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            else:
                names = [re.findall("[a-z]+", n) for m in _NAMES.finditer(tag[4]) for n in (m[1] or m[2] or m[3] or "").lower().split()]
                hints = ASIDE_WORDS.intersection([name, *(w for n in names if STATES.isdisjoint(n) for w in n)])
                if opened["article"]:
                    hints -= {"header"}  # An article's own header holds its title.
                around = path[-1][1]
                mark = MARK if hints and name not in FRAMES else ""
                if len(path) > DEPTH:
                    mark = mark or MARK * around.endswith(MARK)
                    around = around.rpartition("/")[0]
                words = [w for n in names for w in n][:2]
                aside = name in ASIDE_TAGS or path[-1][2]
                path.append((name, f"{around}/{'.'.join([name, *words])}{mark}", aside))
                opened[name] += 1
                if not aside:
                    yield path[-1][1], "", 0
        elif name in BLOCKS:
            yield from block()
        elif name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
    parts.append(html[at:])
    yield from block()


class Token(NamedTuple):
    """A container's path: its occurrence vector, the pages it is on, and the text of its own that is not linked."""

    vector: int
    pages: int
    text: int


def _outer(path: str) -> Iterator[str]:
    """The path and those of all containers around it, from the inside."""
    while path:
        yield path
        path = path.rpartition("/")[0]
    yield ""


def _common(paths: list[str]) -> str:
    """The innermost container that holds all paths."""
    parts = [path.split("/") for path in paths]
    return "/".join(a for a, _ in takewhile(lambda x: x[0] == x[1], zip(min(parts), max(parts), strict=False)))


def _slots(tokens: dict[str, Token], region: Iterable[str]) -> list[str]:
    """The containers that hold the articles, one or more for each template found among the tokens of a region."""
    region = set(region)
    outermost = {tokens[p].vector for p in region if not p or p.rpartition("/")[0] not in region}
    members = {p for p in region if tokens[p].vector in outermost}
    size, nested, classes = Counter(), defaultdict(list), defaultdict(list)
    for path in region:
        slot = next(p for p in _outer(path) if p in members)
        size[slot] += max(tokens[path].text, 0)
        (classes[tokens[path].vector] if path in members else nested[slot]).append(path)
    found = []
    for paths in classes.values():
        most = max(size[p] for p in paths)
        if not most:
            continue
        large = [p for p in paths if size[p] * LEAST_SHARE >= most]
        top = _common(large)
        # Text right beside a slot belongs to it, and so does all of the article around it.
        around = [p for p in _outer(top) if p in tokens and (tokens[p].text > 0 or _ARTICLE.search(p))]
        if around or len(large) > 1:
            slots = [around[-1] if around else top]
        else:
            slots = _slots(tokens, nested[top])
        found.append((most / tokens[paths[0]].pages, slots))
    most = max((n for n, _ in found), default=0)
    return sorted({slot for n, slots in found if n * LEAST_SHARE >= most for slot in slots})


def article_slots(tokens: dict[str, Token]) -> list[str]:
    """The containers that hold the articles: those not marked, and the marked one that has nearly all text, if any."""
    slots, base = [], ""
    while True:
        clear, marked = {}, Counter()
        for path, token in tokens.items():
            if path == base or path.startswith(f"{base}/"):
                end = path.find(MARK, len(base)) + 1
                if end:
                    marked[path[:end]] += max(token.text, 0)
                else:
                    clear[path] = token
        slots += _slots(clear, clear)
        largest = max(marked, key=lambda p: (marked[p], p), default="")
        if marked[largest] <= MARKED_SHARE * sum(max(t.text, 0) for t in clear.values()):
            return slots
        base = largest


def deduce_templates(pages: DataFrame) -> DataFrame:
    """For each host of pages (host, page_id, html), the paths of the slots that hold its articles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list[int]] = {}
        for batch in batches:
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                occurs, texts, sums = Counter(), Counter(), Counter()
                for path, text, linked in read_blocks(html or ""):
                    occurs[path] += not text
                    texts[path] += len(text) - 2 * linked
                    sums[path] = crc32(text.encode("utf-8", "replace"), sums[path])
                for path, n in occurs.items():
                    total = totals.setdefault((host, path), [0, 0, 0, sums[path], sums[path]])
                    total[:] = total[0] + 1, total[1] + page * n % _PRIME, total[2] + texts[path], min(total[3], sums[path]), max(total[4], sums[path])
            if len(totals) > 100_000:
                yield write(totals)
        yield write(totals)

    def write(totals: dict[tuple[str, str], list[int]]) -> pa.RecordBatch:
        keys, values = [*totals], np.array([*totals.values()], np.int64).reshape(-1, 5)
        totals.clear()
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), *map(pa.array, values.T)], names=["host", "path", "pages", "vector", "text", "low", "high"])

    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for rows in batch.column(1).to_pylist():
                # Text that is the same on all pages is the template's own, unless the pages are copies of each other.
                varies = any(r["varies"] and r["text"] > 0 for r in rows)
                slots.append(article_slots({r["path"]: Token(r["vector"], r["pages"], r["text"] if r["varies"] or not varies else 0) for r in rows}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.list_(pa.string()))], names=["host", "slots"])

    # A sum of hashes of page ids, each times the occurrences on the page, stands for an occurrence vector.
    tokens = pages.select("host", F.pmod(F.xxhash64("page_id"), F.lit(_PRIME)).alias("page"), "html").mapInArrow(count, "host string, path string, pages long, vector long, text long, low long, high long")
    summed = tokens.groupBy("host", "path").agg(*(F.sum(c).alias(c) for c in ("pages", "vector", "text")), (F.min("low") < F.max("high")).alias("varies"))
    # What is on one page only is no template.
    shared = summed.filter("pages > 1").groupBy("host").agg(F.collect_list(F.struct("path", "vector", "pages", "text", "varies")).alias("tokens"))
    return shared.mapInArrow(deduce, "host string, slots array<string>")


def extract_text(html: str | None, slots: list[str] | None) -> str:
    """The blocks of a page inside the slots of its host; a page without text there is a template of its own."""
    occurs, texts, blocks = Counter(), Counter(), []
    for path, text, linked in read_blocks(html or ""):
        occurs[path] += not text
        texts[path] += len(text) - 2 * linked
        if text:
            blocks.append((path, text))

    def inside(slots: set[str]) -> list[str]:
        # The first of these around a block decides: a slot, which holds it, or a mark, which keeps it out.
        held = {path for path in texts if next((p for p in _outer(path) if p in slots or p.endswith(MARK)), None) in slots}
        return [text for path, text in blocks if path in held]

    found = inside({*(slots or [])})
    if blocks and not found:
        found = inside({*article_slots({p: Token(n, 1, texts[p]) for p, n in occurs.items()})} or {""})
    return "\n".join(found)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of pages (page_id, url, html): page_id, url, text and n_chars.

    The text is the article's blocks in page order, joined by line breaks, with character references decoded
    and white space inside a block turned into single spaces. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments are left out, unless the article itself lies inside them. A null or empty page has an empty text; pages
    with a null or broken url share one template. Very long and deeply nested pages are read whole. Repeated rows are extracted alike, other columns ignored;
    an empty table gives an empty result.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    templates = stored(deduce_templates(rows), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_text(html, slots) for html, slots in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "slots").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def run_extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(spark.read.parquet(f"{source}/pages.parquet"))
