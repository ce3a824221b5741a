"""Main text of web pages, by differencing pages that lie next to each other on a site.

Within each host, pages are ordered by URL path and each is paired with the neighbour that
shares the longest beginning of the path. Both are cut into lines (blocks of text), the
lines are aligned by their longest common subsequence, and shared lines are deleted: menus,
notices and other template text repeat from page to page, an article does not. A neighbour
that shares nearly all of a page's text is a copy of it and says nothing about templates, so the
next nearest page takes its place. Markup is the second witness: blocks that it names as menus,
adverts or comments go even if the neighbour lacks them, and so does everything outside an
``article`` or ``main`` element on pages that have one. Articles quote each other, so inside such
an element a line is deleted only if every one of at least three neighbours shares it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

RAW = "script|style|noscript|template|iframe|svg|textarea|select|title"
#: A comment, an element whose content is no text, or a tag with its name and attributes.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset({"article", "main"})
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Words in a class, id or role that name something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that turn such a name around: a layout that has a sidebar, an edition free of ads.
TURNED = frozenset("disabled free has have hide no non not off with without".split())

#: Pages before and after a page in the order of paths that may serve as its neighbour.
REACH = 3
#: Share of a page's characters in shared lines from which the other page is a copy.
COPY_SHARE = 0.9
#: Neighbours that must share a line of the main element before it counts as template text.
WITNESSES = 3


class Line(NamedTuple):
    """A block of text and whether markup places it in the page's main element."""

    text: str
    main: bool


def _beside(name: str, attributes: str) -> bool:
    """Whether an element is named as something beside the article."""
    if name in ASIDE:
        return True
    if not attributes or name in ("html", "body"):
        return False
    names = (re.split("[_-]+", n) for m in NAMED.findall(attributes) for n in "".join(m).lower().split())
    return any(not BESIDE.isdisjoint(words) and TURNED.isdisjoint(words) for words in names)


def lines(page: str | None) -> list[Line]:
    """The blocks of text of a page that markup doesn't name as something else.

    Character references are decoded and white space becomes single spaces. A page header
    is left out, the header of an article is not. The page's first main element is never left
    out because of the name of a block around it.
    """
    found: list[Line] = []
    parts: list[str] = []
    depth_main = skipped = at = 0
    seen_main = False
    skip = ""
    page = page or ""

    def end_block() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append(Line(text, depth_main > 0))
            parts.clear()

    for m in MARKUP.finditer(page):
        if not skip and m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        closes = bool(m["close"])
        # a paragraph ends where the next block starts, even if nothing closes it
        next_block = skip == "p" and not closes and name not in INLINE
        first_main = name in MAIN and not closes and not seen_main and not _beside(name, m["attributes"])
        if skip and not next_block and not (first_main and skip not in ASIDE):
            skipped += (name == skip) * (-1 if closes else 1)
            skip = skip if skipped else ""
            continue
        skip = ""
        if name not in INLINE:
            end_block()
        if closes:
            depth_main -= name in MAIN and depth_main > 0
        elif name not in VOID:
            if _beside(name, m["attributes"]) or (name == "header" and not depth_main):
                end_block()
                skip, skipped = name, 1
            else:
                depth_main += name in MAIN
                seen_main |= name in MAIN
    if not skip:
        parts.append(page[at:])
    end_block()
    return found


def line_hash(text: str) -> int:
    """Signed 64-bit hash of a line."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` on a longest common subsequence of both.

    Equal beginnings and ends are matched directly and lines that only one side has are left
    out; the table for the rest is filled row by row.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    edges = [*range(start), *range(len(a) - end, len(a))]
    middle, other = a[start : len(a) - end], b[start : len(b) - end]
    at, other = np.flatnonzero(np.isin(middle, other)), other[np.isin(other, middle)]
    rest = middle[at]
    best = np.zeros((len(rest) + 1, len(other) + 1), np.int32)
    for i, line in enumerate(rest):
        step = np.maximum(best[i, 1:], np.where(other == line, best[i, :-1] + 1, 0))
        best[i + 1, 1:] = np.maximum.accumulate(step)
    i, j, matched = len(rest), len(other), []
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched.append(int(at[i]) + start)
    return np.array(sorted([*edges, *matched]), np.int64)


def template_lines(own: np.ndarray, sizes: np.ndarray, other: np.ndarray) -> np.ndarray | None:
    """Lines of a page that align with lines of another one; None if that is a copy of the page."""
    at = common_lines(own, other)
    return None if sizes[at].sum() >= COPY_SHARE * sizes.sum() else own[at]


def main_text(page: str | None, shared: Collection[int], everywhere: Collection[int] = ()) -> str:
    """The text of a page without template text: lines ``shared`` with its neighbour, or, on a
    page with a main element, all outside of it and lines that are ``everywhere``."""
    kept = lines(page)
    if any(line.main for line in kept):
        kept, shared = [line for line in kept if line.main], everywhere
    return " ".join(line.text for line in kept if line_hash(line.text) not in shared)


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1), F.lit(""))


def neighbours(pages: DataFrame) -> DataFrame:
    """For each page_id, the up to six pages of the same host nearest in order of URL path.

    Pages are sorted over all partitions and numbered with the help of the partitions' row
    counts, so a host may hold any share of them. ``nearness`` is greater the longer the
    beginning of the path that both share, then the fewer pages lie between them.
    """
    keys = pages.select("page_id", _host("url").alias("host"), _path("url").alias("path"))
    spread = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = saved(
        keys.repartitionByRange(spread, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
        .withColumn("place", F.monotonically_increasing_id()),
        "page-order",
    )
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for number, n in counts:
        before += [F.lit(number), F.lit(total)]
        total += n
    if not total:
        return placed.select("page_id", F.col("page_id").alias("partner"), F.struct(F.lit(0), F.lit(0), "page_id").alias("nearness"))
    ordered = placed.select("page_id", "host", "path", (F.create_map(*before)[part] + row).alias("n"))
    both = ordered.alias("a").join(
        ordered.withColumn("away", F.explode(F.array(*[F.lit(k) for k in range(-REACH, REACH + 1) if k])))
        .withColumn("n", F.col("n") + F.col("away")).alias("b"),
        (F.col("a.n") == F.col("b.n")) & (F.col("a.host") == F.col("b.host")),
    )
    sizes = F.sequence(F.lit(1), F.least(F.length("a.path"), F.length("b.path")))
    same = F.when(
        F.least(F.length("a.path"), F.length("b.path")) > 0,
        F.size(F.filter(sizes, lambda k: F.substring("a.path", F.lit(1), k) == F.substring("b.path", F.lit(1), k))),
    ).otherwise(0)
    return both.select(
        F.col("a.page_id").alias("page_id"),
        F.col("b.page_id").alias("partner"),
        F.struct(same.alias("path"), -F.abs("b.away").alias("away"), -F.col("b.page_id").alias("id")).alias("nearness"),
    )


def shared_lines(pages: DataFrame) -> DataFrame:
    """page_id and hashes of its lines that align with lines of neighbours that are no copies of it:
    ``shared`` with the nearest one, and ``everywhere`` if there are enough of them."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [[line.text for line in lines(page)] for page in batch["html"]]
            hashes, sizes = ([list(map(f, page)) for page in texts] for f in (line_hash, len))
            yield pd.DataFrame({"page_id": batch["page_id"], "hashes": hashes, "sizes": sizes})

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = list(map(template_lines, batch["own"], batch["sizes"], batch["other"]))
            yield pd.DataFrame({"page_id": batch["page_id"], "nearness": batch["nearness"], "shared": shared}).dropna(subset="shared")

    known = pages.where("page_id is not null")
    hashes = known.select("page_id", "html").mapInPandas(hashed, "page_id long, hashes array<long>, sizes array<int>")
    hashes = saved(hashes.dropDuplicates(["page_id"]), "page-lines")
    # The neighbours' lines travel once for each pair, a page's own lines only once.
    pairs = (
        neighbours(known)
        .withColumn("nearness", F.to_json("nearness"))
        .join(hashes.select(F.col("page_id").alias("partner"), F.col("hashes").alias("other")), "partner")
        .drop("partner")
        .join(hashes.withColumnRenamed("hashes", "own"), "page_id")
    )
    found = pairs.select("page_id", "nearness", "own", "sizes", "other").mapInPandas(
        aligned, "page_id long, nearness string, shared array<long>"
    )
    nearness = F.from_json("nearness", "path int, away int, id long")
    each = F.collect_list("shared")  # six at most
    in_all = F.aggregate(F.slice("each", 2, REACH * 2), F.get("each", F.lit(0)), F.array_intersect)
    by_page = found.groupBy("page_id").agg(F.max_by("shared", nearness).alias("shared"), each.alias("each"))
    everywhere = F.when(F.size("each") >= WITNESSES, in_all).alias("everywhere")
    # Lines that are everywhere are shared with the nearest neighbour too.
    return saved(by_page.where(F.size("shared") > 0).select("page_id", "shared", everywhere), "shared-lines")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row (page_id, url, html).

    Null and empty pages have an empty text. Pages without a url count as one host's. Rows
    without a page_id and repeated rows are all returned.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = ([set() if v is None else set(v) for v in batch[c]] for c in ("shared", "everywhere"))
            texts = list(map(main_text, batch["html"], *known))
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))
            })

    rows = pages.select("page_id", "url", "html").join(shared_lines(pages), "page_id", "left")
    return rows.mapInPandas(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(table(spark, data_dir, "pages"))
