"""Main text of web pages: what markup leaves, without the strings that a host repeats on most of its pages.

Blocks inside an article are its text, and blocks inside menus, footers and the
like are not.  What is left of each page is a stream of tokens.  Strings that
stand on a large share of the host's different pages are boilerplate; they are
removed and the rest is kept.  They are found as in a suffix array that is
sorted by the first tokens only, and whose ranges are spread over the cluster:
all suffixes inside a longer repeated string are repeated too, so together they
cover it whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from tillwise.llm.storage import stored
from tillwise.llm.text_arrays import add_from_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOILERPLATE = frozenset("head nav footer aside form script style noscript template button select textarea svg iframe object dialog menu".split())
#: Elements that can stand in a head; any other ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Whole names in a class, id or role that mark an element as no part of the main text.
MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav navbar "
                  "navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split())
#: Marks that only stand for themselves: as part of a longer name they are also used for headings and for all kinds of boxes.
WHOLE_MARKS = frozenset("ad ads banner header modal notice widget".split())
#: What follows a mark in the name of the element that holds it, as in "comment-list".
HOLDERS = frozenset("area banner bar block body box buttons container content form icons inner items links list menu modal notice overlay panel popup "
                    "section text thread widget wrap wrapper".split())
#: What stands before "header" in the name of a page's own header.
PAGE_PARTS = frozenset("global main masthead page site top".split())


@lru_cache(100_000)
def marks_boilerplate(name: str) -> bool:
    """Whether a class, id or role says that its element is no main text: "comments", "main-nav", "cookie-banner", but not "no-sidebar"."""
    parts = re.split(r"[-_]+", name)
    if name in MARKS:
        return True
    if len(parts) < 2 or parts[0] in ("has", "hide", "is", "no", "with", "without"):
        return False
    if parts[-1] == "header":
        return parts[-2] in PAGE_PARTS
    own = MARKS - WHOLE_MARKS
    return parts[-1] in own or (parts[-1] in HOLDERS and parts[-2] in own)


class _Blocks(HTMLParser):
    """Collects blocks of text, each with whether it lies inside an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.counts: dict[str, int] = {}
        self.hidden = self.inside = 0
        #: Numbers of the open elements with a marking name, and of those found to hold an article, which stay.
        self.marked: list[int] = []
        self.kept: set[int] = set()
        self.marks = 0
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append((self.parts, self.inside > 0))
            self.parts = []

    def texts(self) -> list[tuple[str, bool]]:
        """Text of each block without what marked elements hold."""
        found = ((" ".join("".join(t for t, marked in parts if self.kept.issuperset(marked)).split()), inside) for parts, inside in self.blocks)
        return [(text, inside) for text, inside in found if text]

    def leave(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that was opened inside it."""
        while self.counts.get(tag):
            name, hidden, article, marked = self.open.pop()
            if marked:
                self.marked.pop()
            self.counts[name] -= 1
            self.hidden -= hidden
            self.inside -= article
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in HEAD):
            self.leave("head")
        if tag not in INLINE and tag != "br":
            self.end_block()
            self.leave("p")
        if tag == "br":
            self.parts.append((" ", ()))
        if tag in VOID:
            return
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
        article = tag in ("article", "main")
        hidden = (tag in BOILERPLATE or (tag == "header" and not self.inside) or any(k == "hidden" for k, _ in attrs))
        # An article inside another is a comment on it or the like, so only there a name can hide it.
        main = article and not self.counts.get("article")
        marked = tag not in ("html", "body") and not main and any(map(marks_boilerplate, words))
        if main:
            self.kept.update(self.marked)
        if marked:
            self.marks += 1
            self.marked.append(self.marks)
        self.open.append((tag, hidden, article, marked))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.hidden += hidden
        self.inside += article

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.leave("head")
        if not self.hidden:
            self.parts.append((data, tuple(self.marked)))


def page_blocks(html: str) -> tuple[list[str], bool]:
    """Blocks of a page outside marked boilerplate, and whether an article holds them all."""
    parser = _Blocks()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment without an end hides the rest
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    blocks = parser.texts()
    article = [text for text, inside in blocks if inside]
    return (article, True) if article else ([text for text, _ in blocks], False)


def prefixes(blocks: list[str], depth: int | None) -> list[tuple[int, int, int]]:
    """Each suffix of each block's tokens, as its place, and size and hash of its first ``depth`` tokens.

    Suffixes shorter than that are left out, unless they are a whole block.  Without ``depth`` there are only whole blocks.
    """
    out, place = [], 0
    for block in blocks:
        tokens = block.split(" ")
        size = min(depth or len(tokens), len(tokens))
        out += [(place + i, size, xxhash.xxh64_intdigest(" ".join(tokens[i : i + size])) - (1 << 63)) for i in range(len(tokens) - size + 1)]
        place += len(tokens)
    return out


def suffix_tables(batches: Iterable[pd.DataFrame], depth: int, rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """The :func:`prefixes` of all pages (``row, host, same, article, blocks``), in tables of about ``rows`` rows.

    Most pages have only a few, and a table for each page takes far longer than what it holds.
    """
    names, found = ["row", "host", "same", "place", "size", "prefix"], []
    for batch in batches:
        for row, host, same, article, blocks in batch.itertuples(index=False):
            found += [(row, host, same, *p) for p in prefixes(list(blocks), None if article else depth)]
            if len(found) >= rows:
                yield pd.DataFrame(found, columns=names)
                found = []
    if found:
        yield pd.DataFrame(found, columns=names)


def _uncovered(blocks: list[str], runs: list[tuple[int, int]]) -> str:
    """The blocks without the tokens that ``runs`` (place and size) cover."""
    covered = {i for place, size in runs for i in range(place, place + size)}
    out, place = [], 0
    for block in blocks:
        tokens = block.split(" ")
        out.append(" ".join(t for i, t in enumerate(tokens, place) if i not in covered))
        place += len(tokens)
    return "\n".join(filter(None, out))


def main_text(pages: DataFrame, depth: int = 8, least_share: float = 0.5, least_pages: int = 4, most_frequent: int = 100_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id, url, html``).

    White space inside a block becomes one space and blocks are joined by a line
    break.  Strings of ``depth`` tokens or more, and whole shorter blocks, are left
    out if at least ``least_pages`` pages of the host and ``least_share`` of all its
    pages have them; pages with equal text count as one.  Inside an article only
    whole blocks are.  A null or empty page has an empty text; repeated rows and
    null ids or addresses are kept; other columns are ignored.
    """
    def parse(pages: list[str | None]) -> tuple[list, list]:
        found = [page_blocks(p or "") for p in pages]
        return [b for b, _ in found], [a for _, a in found]

    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1)))
    parsed = add_from_texts(pages.select("page_id", "url", F.col("html").alias("text")), {"blocks": ArrayType(StringType()), "article": BooleanType()}, parse)
    parsed = stored(parsed.drop("text").withColumns({"row": F.monotonically_increasing_id(), "host": host, "same": F.xxhash64("blocks")}), "blocks")
    hosts = stored(parsed.where("size(blocks) > 0").select("host", "same").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
                   .where(F.col("all_pages") >= least_pages), "hosts")

    array = stored(parsed.where("size(blocks) > 0").join(hosts, "host", "left_semi").select("row", "host", "same", "article", "blocks").mapInPandas(
        lambda batches: suffix_tables(batches, depth), "row long, host long, same long, place int, size int, prefix long"), "suffixes")
    key = ["host", "size", "prefix"]
    ranges = stored(array.groupBy(*key, "same").agg(F.count("*").alias("n")).groupBy(*key).agg(F.count("*").alias("pages"), F.sum("n").alias("n"))
                    .where(F.col("pages") >= least_pages).join(hosts, "host").where(F.col("pages") >= least_share * F.col("all_pages")).select(*key, "n"), "ranges")
    # At most ``most_frequent`` ranges can hold that share of all suffixes, so these are safe to broadcast.
    frequent = F.col("n") * most_frequent >= array.count()
    repeated = array.join(F.broadcast(ranges.where(frequent)), key, "left_semi").unionByName(array.join(ranges.where(~frequent), key, "left_semi"))
    runs = stored(repeated.groupBy("row").agg(F.collect_list(F.struct("place", "size")).alias("runs")), "runs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_uncovered(list(b), [(r["place"], r["size"]) for r in found]) for b, found in zip(batch["blocks"], batch["runs"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts)

    plain = parsed.join(runs, "row", "left_anti").withColumn("text", F.array_join("blocks", "\n")).select("page_id", "url", "text")
    shown = parsed.join(runs, "row").select("page_id", "url", "blocks", "runs")
    cleaned = shown.mapInPandas(cut, plain.schema)
    return plain.unionByName(cleaned).withColumn("n_chars", F.length("text").cast(LongType()))
