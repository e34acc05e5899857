"""The main text of web pages, told from site furniture by comparing the pages of a host.

The element trees of all pages of a host are merged into one tree. There, an
element on m pages is as important as its pages differ: the entropy, on a
scale from 0 to 1, of the arrangements of children seen below it and of the
texts seen in it. Importance flows up from children to parents, more so where
an element always looks the same (Yi, Liu and Li, 2003). A branch that hardly
differs between pages is furniture and is cut from every page.

What an element is called is part of its looks: a ``nav`` or a block of class
``cookie-notice`` has no importance, however often its text changes, and an
``article`` is never cut as a whole or in part for being repeated. Hosts with
few pages are judged by names alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import stored
from quarry.sources.tables import read_table

# An element counts as seen on a site from this many pages and this share of its pages on. The
# share also bounds the merged tree of a site of any size: 100 times the elements of one page.
MIN_PAGES = 5
MIN_SHARE = 0.01
# How much of an element's importance comes from below it, if it always has the same children.
FROM_CHILDREN = 0.9
LEAST_IMPORTANCE = 0.3

# Elements that are never part of the text.
SILENT_TAGS = set(
    "aside audio button canvas dialog embed footer form head header iframe map menu nav noscript object "
    "script select style svg template textarea title video".split()
)
# Words in classes, ids and roles that name site furniture.
SILENT_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted related respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody tfoot thead tr ul".split()
)
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Which open elements a new one ends without an end tag, and what they stop at.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"})}
ENDED_BY |= dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"}))
ENDED_BY |= dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"}))
ENDED_BY |= dict.fromkeys(BLOCKS - set(ENDED_BY), ({"p", "head"}, {"td", "th", "article", "button"}))
ENDED_BY["body"] = ({"head"}, set())
# A tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*$")


@lru_cache(1 << 16)
def _code(*parts) -> int:
    return int.from_bytes(blake2b(repr(parts).encode(), digest_size=8).digest(), "little", signed=True)


class _Element:
    __slots__ = ("parent", "tag", "name", "silent", "article", "holds_article", "children", "text", "code", "depth")

    def __init__(self, parent: _Element | None, tag: str, attributes: dict):
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())) if names.strip() else set()
        self.parent, self.tag = parent, tag
        self.name = tag + " " + " ".join(sorted(words))
        self.article = bool(parent and parent.article)
        if self.article:
            words.discard("header")
        hidden = "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style") or "")
        self.silent = "hidden" if hidden else "name" if words & SILENT_NAMES else ""
        if tag in SILENT_TAGS and not (tag == "header" and self.article):
            self.silent = self.silent or ("name" if tag in ("form", "header") else "tag")
        self.article = self.article or tag == "article"
        self.holds_article = False
        self.children: Counter = Counter()
        self.text: list[str] = []
        self.depth = parent.depth + 1 if parent else 0
        self.code = 0
        if parent:
            # Position among siblings of one name; from the eighth on they count as one.
            self.code = _code(parent.code, self.name, min(parent.children[self.name], 7)) if not parent.article else 0
            parent.children[self.name] += 1


class _Page(HTMLParser):
    """Elements of a page in order, and its text pieces with the element each stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Element(None, "", {})]
        self.elements = [self.open[0]]
        self.count: Counter = Counter()
        self.pieces: list[tuple[int, _Element, str]] = []
        self.block = 0
        self.has_article = False
        self.feed(CUT_OFF.sub("", html))
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end(self, tags: set, stops: set) -> None:
        if any(self.count[t] for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in tags:
                    for element in self.open[k:]:
                        self.count[element.tag] -= 1
                    del self.open[k:]
                    return
                if self.open[k].tag in stops:
                    return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        self.block += tag in BLOCKS
        if tag in VOID:
            self.pieces.append((self.block, self.open[-1], " " if tag == "br" else ""))
            return
        element = _Element(self.open[-1], tag, dict(attrs))
        if tag == "article" and not element.silent and not self.has_article:
            self.has_article = True
            for around in self.open:
                around.holds_article = True
        self.elements.append(element)
        self.open.append(element)
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.block += tag in BLOCKS
        self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.block, self.open[-1], data))
        if not self.open[-1].article:
            self.open[-1].text.append(data)

    def silent(self, furniture: frozenset = frozenset()) -> set[int]:
        """Ids of the elements to leave out: named ones, those on the list, and all inside them."""
        out = set()
        for e in self.elements[1:]:
            named = e.silent and not (e.silent == "name" and e.holds_article)
            listed = e.code in furniture and not e.article and not e.holds_article
            if named or listed or id(e.parent) in out:
                out.add(id(e))
        return out

    def main_text(self, furniture: frozenset) -> str:
        silent = self.silent(furniture)
        heard = (p for p in self.pieces if id(p[1]) not in silent)
        blocks = (" ".join("".join(text for _, _, text in block).split()) for _, block in groupby(heard, lambda p: p[0]))
        return "\n".join(b for b in blocks if b)


def _furniture(pages: DataFrame) -> DataFrame:
    """host and the codes of elements that hardly differ between its pages."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = _Page(html)
                silent = page.silent()
                found = set()
                for e in page.elements:
                    if id(e) not in silent and not e.article:
                        place = (host, e.code, e.parent.code if e.parent else None, e.depth)
                        found.add((*place, False, _code(*e.children.items())))
                        text = " ".join("".join(e.text).split())
                        if text:
                            found.add((*place, True, _code(text)))
                seen.update(found)
            if seen:
                columns = [pa.array(c) for c in zip(*seen)]
                columns[2] = columns[2].cast(pa.int64())
                yield pa.record_batch([*columns, pa.array(list(seen.values()))], ["host", "code", "parent", "depth", "is_text", "value", "pages"])

    # One entropy for arrangements and texts: 0 if all pages agree, 1 if no two do.
    total = F.sum("pages")
    entropy = F.ln(total) - F.sum(F.col("pages") * F.ln("pages")) / total
    looks = (
        pages.mapInArrow(observe, "host string, code long, parent long, depth long, is_text boolean, value long, pages long")
        .groupBy("host", "code", "parent", "depth", "is_text", "value")
        .agg(total.alias("pages"))
        .groupBy("host", "code", "parent", "depth", "is_text")
        .agg(total.alias("pages"), F.count("*").alias("kinds"), F.try_divide(entropy, F.ln(total)).alias("differs"))
    )
    # Read twice below; parsing every page again would cost far more than these few rows.
    looks = stored(looks, "site-elements")
    sites = looks.where("depth = 0 and not is_text").select("host", F.greatest(F.lit(MIN_PAGES), F.ceil(F.col("pages") * MIN_SHARE)).alias("least"))
    common = looks.join(sites, "host").where("pages >= least").drop("least")

    def judge(tree: pd.DataFrame) -> pd.DataFrame:
        """From the deepest elements up, the importance of each."""
        below: dict[int, list] = {}
        low = []
        for (depth, code), looks in tree.sort_values("depth", ascending=False).groupby(["depth", "code"], sort=False):
            parts = below.pop(code, []) + [(n, d) for n, d, text in zip(looks.pages, looks.differs, looks.is_text) if text]
            arranged = looks[~looks.is_text]
            if parts and len(arranged) and depth:
                shared = FROM_CHILDREN ** int(arranged.kinds.iloc[0])
                inner = np.average([d for _, d in parts], weights=[n for n, _ in parts])
                importance = (1 - shared) * arranged.differs.iloc[0] + shared * inner
                below.setdefault(looks.parent.iloc[0], []).append((arranged.pages.iloc[0], importance))
                if importance < LEAST_IMPORTANCE:
                    low.append(code)
        return pd.DataFrame({"host": [tree.host.iloc[0]], "codes": [low]}, dtype=object)[: len(low)]

    return common.groupBy("host").applyInPandas(judge, "host string, codes array<long>")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: its article without menus, notices, adverts, forms or comments.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The host in the url says which pages belong together; urls without one
    share a site. Returns one row per input row, repeated rows and null ids
    included: ``page_id``, ``url`` and ``text``. Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks. A null or empty page has an empty text. A page that
    equals all others of its site keeps what the names of its elements leave.

    Pages are joined with their site's furniture, a list bounded by the
    elements of a page. Spark sends small lists to every task and splits hosts
    with very many pages otherwise.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    furniture = stored(_furniture(pages.select("host", "html")), "site-furniture")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, codes in zip(batch.column("html").to_pylist(), batch.column("codes").to_pylist()):
                page = _Page(html)
                texts.append(page.main_text(frozenset(codes or ())) or page.main_text(frozenset()))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(furniture, "host", "left").select("page_id", "url", "html", "codes").mapInArrow(
        extract, f"page_id {kind}, url string, text string"
    )


def main_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every row of the pages table."""
    return main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
