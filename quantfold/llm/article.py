"""Main text of web pages, by the template that pages of one host share."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import StoredSteps

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
ARTICLE = frozenset(["article", "main"])
# Elements and names of elements that hold page furniture.
FURNITURE = frozenset("head nav footer aside form button dialog menu".split())
FURNITURE_WORD = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu\w*|breadcrumbs?|footer|sidebar|"
                  r"comments?|cookies?|notice|consent|newsletter|subscribe|share|social|related|popup|modal)")
# Words that say where furniture stands or what shape it has, not what else the element holds.
PLACE_WORD = (r"(?:site|global|main|primary|secondary|top|bottom|left|right|sticky|box|bar|block|list|links?|items?|area|section|"
              r"widget|container|wrap|wrapper|inner|buttons?|icons?|posts?|articles?|form|slot|unit|\d+)")
FURNITURE_NAME = re.compile(rf"(?:{PLACE_WORD}[_-]+)*{FURNITURE_WORD}(?:[_-]+(?:{FURNITURE_WORD}|{PLACE_WORD}))*", re.I)
HEADER_NAME = re.compile(rf"(?:{PLACE_WORD}[_-]+)*header(?:[_-]+{PLACE_WORD})*", re.I)


@lru_cache(maxsize=1 << 14)
def furniture_names(names: str) -> tuple[bool, bool]:
    """Whether one of an element's names stands for furniture, and whether one stands for a header."""
    each = names.split()
    return any(map(FURNITURE_NAME.fullmatch, each)), any(map(HEADER_NAME.fullmatch, each))


def text_nodes(page: str) -> Iterator[tuple[str, str, int, bool, bool, bool]]:
    """Each text of a page with its path, the number of its article, and whether it lies in furniture or in a link.

    Articles inside another count as part of it; number 0 is outside all.  Furniture
    around an article and furniture inside it are told apart, in this order.
    An empty path and text mark a block boundary.
    """
    stack: list[tuple[str, str, int, bool, bool, bool]] = [("", "", 0, False, False, False)]
    at = articles = 0
    found = False  # an article element outside furniture
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield stack[-1][1], page[at:m.start()], *stack[-1][2:]
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name not in INLINE:
            yield "", "", 0, False, False, False
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            if name == "p" and stack[-1][0] == "p":
                stack.pop()
            _, path, article, around, furniture, link = stack[-1]
            names = " ".join(x.strip("\"'") for x in NAMES.findall(m[4])) if m[4] else ""
            if name in ARTICLE and not article:
                articles += 1
                article, around, furniture = articles, furniture, False
            named, header = furniture_names(names) if names else (False, False)
            # the first article is the page's own whatever it is called; later ones can be comments or adverts
            own = name in ("html", "body", "main") or name == "article" and not found
            furniture |= name in FURNITURE or not article and (name == "header" or header and not own) or named and not own
            found |= name == "article" and not furniture and not around
            if name not in INLINE and len(stack) < 60:
                path += f"/{name}" + (f".{names}" if names else "")
            stack.append((name, path, article, around, furniture, link or name == "a"))
    if at < len(page):
        yield stack[-1][1], page[at:], *stack[-1][2:]


def text_blocks(page: str) -> Iterator[list[tuple[str, str, int, bool, bool, bool]]]:
    """The texts of a page, those between two block boundaries together."""
    block = []
    for node in text_nodes(page):
        if node[1]:
            block.append(node)
        elif block:
            yield block
            block = []
    if block:
        yield block


def own_articles(blocks: list[list[tuple[str, str, int, bool, bool, bool]]]) -> set[int]:
    """The numbers of the articles that hold the page's main text; none where the page marks no article."""
    sizes: Counter = Counter()
    for block in blocks:
        for _, text, article, around, furniture, _ in block:
            if article and not furniture and text.strip():
                sizes[article, around] += len(text)
    # what holds the only articles of a page is no furniture: the longest of them is the page's own
    return {article for article, around in sizes if not around} or {article for (article, _), _ in sizes.most_common(1)}


def _code(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def token_vectors(pages: DataFrame) -> DataFrame:
    """Per host and token: its page count, size, element and a digest of its occurrence vector.

    Tokens are element paths, and texts together with their path.  An element has
    the size of its two tags, a text that of its words.  The digest is
    the exclusive or, over pages, of a hash of the page and the token's count in it, so
    two tokens share a digest when they occur equally often on every page, and
    parts of a host add up without bringing its pages together.  The smallest and largest hash of
    the articles beside a token tell whether it stands with more than one article.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, int, int, int], list[int]] = {}
            for page_id, host, page in zip(*(c.to_pylist() for c in batch.columns)):
                counts: Counter = Counter()
                blocks = list(text_blocks(page))
                own = own_articles(blocks)
                article = _code(" ".join(text for block in blocks for _, text, at, _, furniture, _ in block
                                         if not furniture and (not own or at in own)))
                for block in blocks:
                    if path := block[0][0]:
                        element, words = _code(path), "".join(text for _, text, *_ in block).split()
                        counts[element, 0, 2] += 1
                        if words:
                            counts[_code(path + "\n" + " ".join(words)), element, len(words)] += 1
                for (token, element, size), n in counts.items():
                    x = seen.setdefault((host, token, element, size), [0, 0, article, article])
                    x[0] += 1
                    x[1] ^= _code(f"{page_id} {n}")
                    x[2:] = min(x[2], article), max(x[3], article)
            rows = [(*k, *x) for k, x in seen.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, (pa.string(), *[pa.int64()] * 7))],
                ["host", "token", "element", "size", "pages", "vector", "lo", "hi"])

    return (pages.select("page_id", "host", "html").mapInArrow(
        run, "host string, token long, element long, size long, pages long, vector long, lo long, hi long")
        .groupBy("host", "token", "element", "size").agg(
            F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))


def templates(pages: DataFrame, share: float = 0.8, min_pages: int = 5, min_size: int = 3) -> DataFrame:
    """Per host, the fixed texts of its template.

    Tokens with equal occurrence vectors form a class.  Classes on at least
    ``share`` of the host's pages and of at least ``min_size`` tags and words make up the
    template with all their texts; a smaller class may agree by chance, as a common
    heading does, and belongs to the template only where it is nested in an
    element of a class that does.  Texts that only stand with one and the same article, as
    those of its copies do, count as part of it.  Hosts with fewer than ``min_pages`` pages have no template.
    """
    # rare tokens go before the join, but only once the counts of all tasks are added up
    tokens = token_vectors(pages).where((F.col("pages") >= share * min_pages) & (F.col("lo") < F.col("hi")))
    hosts = pages.groupBy("host").agg(F.count("*").alias("host_pages")).where(F.col("host_pages") >= min_pages)
    frequent = tokens.join(hosts, "host").where(F.col("pages") >= share * F.col("host_pages"))
    classes = frequent.groupBy("host", "vector").agg(
        (F.sum("size") >= min_size).alias("large"), F.collect_list(F.struct("token", "element")).alias("tokens"))
    return classes.groupBy("host").agg(
        F.flatten(F.collect_list(F.when(F.col("large"), F.col("tokens.token")))).alias("template"),
        F.flatten(F.collect_list(F.when(~F.col("large"), F.col("tokens")))).alias("small")).selectExpr(
        "host", "concat(template, transform(filter(small, t -> array_contains(template, t.element)), t -> t.token)) as fixed")


def main_text(page: str, fixed: frozenset[int]) -> str:
    """Text of the slots that hold the article, blocks joined by one space.

    Fixed texts that make up over four fifths of a marked article are what its near copies share, and stay.
    """
    blocks = list(text_blocks(page))
    own = own_articles(blocks)
    texts, template = [], []
    for block in blocks:
        kept = [(text, link) for _, text, article, _, furniture, link in block if not furniture and (not own or article in own)]
        raw = "".join(text for text, _ in kept)
        text = " ".join(html.unescape(raw).split())
        # outside a marked article, a block that is mostly links is a menu
        if text and (own or 2 * sum(len(t) for t, link in kept if link) <= len(text)):
            texts.append(text)
            template.append(bool(fixed) and _code(block[0][0] + "\n" + " ".join("".join(t for _, t, *_ in block).split())) in fixed)
    if own and 5 * sum(len(t) for t, is_fixed in zip(texts, template) if is_fixed) > 4 * sum(map(len, texts)):
        return " ".join(texts)
    return " ".join(t for t, is_fixed in zip(texts, template) if not is_fixed)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of each page.

    Pages of a host share a template, found by ``templates``; its fixed texts, also
    those inside the article, and the slots in menus, headers, footers, sidebars, notices, adverts, forms and
    comments are left out.  Where a page marks its article, every other slot is
    left out too; what holds the article never counts as furniture.  Null or empty html gives an empty text, a null url counts as a
    host of its own, and every input row gives one row; other columns
    are not read.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, frozenset(fixed or ()))
                     for page, fixed in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    # stored first: a join right after the aggregate could not split the pages of one host over tasks
    fixed = StoredSteps(pages.sparkSession, "templates").store(templates(rows), "fixed")
    return rows.join(fixed, "host", "left").select("page_id", "url", "html", "fixed").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))
