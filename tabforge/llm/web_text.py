"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree of style nodes (paths of tags and
classes).  A node whose layout and content hardly differ between pages is
boilerplate: its importance, by entropy, is low, and its branch is removed from
each page.  Where the markup itself states a part's role (a menu, an advert, an
article's own paragraphs), the role decides.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.text import add_columns, slices
from tabforge.session import scratch_path

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
#: An opening tag ends an open one of the same kind just above it.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset("article main".split())
#: Parts that are never main text, by tag or by a word of their class, id or role.
APART_TAGS = frozenset("head nav header footer aside form button select dialog menu object svg".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "share sharing sidebar social sponsor sponsored subscribe widget".split())
STYLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts that an article's own text is made of, if they have no class.
TEXT_TAGS = HEADINGS | frozenset("p ul ol li dl dt dd blockquote pre table thead tbody tr td th caption figure figcaption".split())

#: Stated roles of blocks.  Only blocks of the highest role that a page has are its main text.
APART, FORM, PLAIN, INNER, MAIN = -2, -1, 0, 1, 2


class Block(NamedTuple):
    """A block of text: its style path, its role, and whether it is an article's own plain text."""

    path: str
    role: int
    own: bool
    text: str


@lru_cache(maxsize=20_000)
def style_of(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """A node's style (tag, class, id and role), whether it is set apart, and whether it is a plain tag.

    The root and the body are the whole page: their class words say nothing about a part.
    """
    names = " ".join("".join(m) for m in STYLE.findall(attributes)).lower()
    apart = tag not in ("html", "body") and (tag in APART_TAGS or bool(APART_WORDS & set(re.split(r"[^a-z]+", names))))
    return f"{tag}.{names}" if names else tag, apart, not names


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order."""
    found: list[Block] = []
    # tag, path, role, own text of an article, role of headings
    stack = [("", "", PLAIN, False, APART)]
    piece: list[str] = []

    def close():
        if piece:
            text = " ".join(html.unescape("".join(piece)).split())
            piece.clear()
            if text:
                found.append(Block(*stack[-1][1:4], text))

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            piece.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            piece.append(" ")
        if not tag or tag in INLINE or tag in VOID and tag != "hr":
            continue
        close()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in SELF_ENDING:
                stack.pop()
            style, apart, plain = style_of(tag, m[4] if "=" in m[4] else "")
            _, path, above, own, heading = stack[-1]
            role, next_heading = above, APART
            if tag in ARTICLE and not apart:  # ends what it inherits from above
                role, own = (MAIN if above in (PLAIN, MAIN) else INNER), True
            elif tag in HEADINGS and heading > APART and not apart:
                role, own = heading, True
            elif apart:
                role = FORM if tag == "form" and above in (PLAIN, FORM) else APART
                if tag == "header" and above >= INNER:
                    next_heading = above  # an article's own header holds its title
            elif heading > APART:
                next_heading = heading
            stack.append((tag, f"{path}/{style}", role, own and (tag in ARTICLE or plain and tag in TEXT_TAGS), next_heading))
    piece.append(page[at:])
    close()
    return found


def site_styles(pages: DataFrame, *, html_column: str, host: str) -> DataFrame:
    """The merged style tree: host, node, pages that have it, and its importance (0 to 1).

    Importance is the larger of two entropies over the host's pages, each as a
    share of the most it could be: of the node's layout and of its content.
    Copies of a page count once.  Parts that are set apart and an article's own
    plain text need no verdict and are left out.
    """

    def nodes(batches):
        for batch in slices(batches, "html"):
            rows = []
            for where, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                judged, whole = defaultdict(list), xxhash.xxh3_64()
                for block in blocks(page or ""):
                    if block.role > APART:
                        whole.update(block.text.encode() + b"\n")
                        if not block.own:
                            judged[block.path].append(block.text)
                page_print = whole.intdigest() - (1 << 63)
                for path, texts in judged.items():
                    rows.append((where, page_print, path, "layout", len(texts)))
                    rows.append((where, page_print, path, "content", zlib.crc32("\n".join(texts).encode())))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("node", pa.string()), ("kind", pa.string()), ("value", pa.int64())])
    seen = (pages.select(F.col(host).alias("host"), F.col(html_column).alias("html"))
            .mapInArrow(nodes, "host string, page long, node string, kind string, value long").distinct()
            .groupBy("host", "node", "kind", "value").count())
    n = F.sum("count")
    entropy = F.ln(n) - F.sum(F.col("count") * F.ln("count")) / n
    return (seen.groupBy("host", "node", "kind").agg(n.alias("pages"), F.when(n > 1, entropy / F.ln(n)).otherwise(1.0).alias("share"))
            .groupBy("host", "node").agg(F.max("pages").alias("pages"), F.max("share").alias("importance")))


def main_text(page: str | None, dull: set[str]) -> str:
    """The page's blocks of its highest role, without those of ``dull`` nodes, one per line."""
    found = [b for b in blocks(page or "") if b.role > APART and (b.own or b.path not in dull)]
    role = max((b.role for b in found), default=PLAIN)
    if role == FORM:  # a form around the whole page: its paragraphs and headings
        return "\n".join(b.text for b in found if re.match("(?:p|h[1-6])(?:[.]|$)", b.path.rsplit("/", 1)[-1]))
    return "\n".join(b.text for b in found if b.role == role)


def extract(pages: DataFrame, *, html_column: str = "html", url: str = "url", keep: list[str] | None = None,
            least_importance: float = 0.3, least_pages: int = 3) -> DataFrame:
    """Add ``text``: the main text of each page, one line per block.

    Blocks of parts that the markup sets apart go, and so do branches that at
    least ``least_pages`` different pages of the host share with an importance
    under ``least_importance``, inside articles as well as outside.  If a page
    marks an article, its text is that of the article alone.  A null or empty
    page has an empty text; equal rows get equal texts.
    """
    taken = {c.lower() for c in pages.columns}
    host, boilerplate = (next(n for i in range(len(taken) + 1) if (n := f"{name}{i}") not in taken) for name in ("site_host", "site_boilerplate"))
    named = pages.withColumn(host, F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit(""))))
    path = scratch_path(pages.sparkSession, "site-styles")
    low = site_styles(named, html_column=html_column, host=host).where(
        (F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    low.groupBy(F.col("host").alias(host)).agg(F.collect_list("node").alias(boilerplate)).write.parquet(path)
    # Written first, so that Spark knows its size: a small table is broadcast, a large one meets the pages in a shuffle.
    joined = named.join(pages.sparkSession.read.parquet(path), host, "left")

    def apply(texts, boilerplate):
        return [[main_text(page, set(dull or ())) for page, dull in zip(texts, boilerplate)]]

    return add_columns(joined, lambda: apply, T.StructType([T.StructField("text", T.StringType())]), text=html_column,
                       keep=keep or pages.columns, also=(boilerplate,))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, keep=["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
