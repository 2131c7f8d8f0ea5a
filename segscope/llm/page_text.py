"""Main text of web pages.

Containers that say what they hold decide first: scripts, navigation, footers,
sidebars, forms, and blocks named as adverts, notices or comments are dropped;
if the page marks an article or a main part, its text is the result, also where
that part lies in such a container. Names count as a whole: ``sidebar`` is a
sidebar, ``has-sidebar`` isn't.

Every page is then compared with the page of the nearest URL on its host, marked
ones with marked ones: both pages' text lines are aligned by their longest
common subsequence. Without a mark, shared lines are what the site repeats and
are deleted. A page whose lines are all shared is a copy of its neighbour and is
kept whole. Two articles may well have a sentence in common, so in a marked part
a shared line is deleted only as a notice of the site: if nearly all different
articles of the host share it with a neighbour that is otherwise another text.

Null and empty pages have an empty text. Unclosed tags end
where HTML ends them, at the latest with the page. Pages
with equal URLs are neighbours in the order of their ids; a null URL counts as
an empty one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.operators.ranking import bucketed_positions
from segscope.session import materialize
from segscope.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("nav aside form footer menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open paragraph.
ENDS_P = HEADINGS | frozenset("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form header hr li main menu nav ol p pre section table ul".split())
#: Elements that end at the next one of a kind, and the elements in which that next one must be.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
CELLS = frozenset("table td th caption".split())
#: A line is a site's notice if at least this share of its articles, and so many of them, repeat it.
NOTICE_SHARE = 0.9
NOTICE_ARTICLES = 20
_NAMES = re.compile(r"(?<![^\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
COMMENTS = re.compile(r"(?:post-|user-)?comments?(?:-(?:area|list|section|body|wrapper|container))?|disqus(?:_thread)?|replies|respond", re.I)
#: Whole names (class, id or role) of something other than the main text.
NAMED = re.compile(
    COMMENTS.pattern + r"|ads?(?:-(?:slot|unit|container|wrapper|banner|box))?|advert\w*|banner|breadcrumbs?|complementary|consent|contentinfo"
    r"|cookies?(?:-(?:banner|consent|notice|bar))?|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter(?:-(?:signup|form|box))?|notice|popup|promo\w*"
    r"|related(?:-(?:posts|articles|stories|links|content))?|search(?:-(?:form|box|bar))?|shar(?:e|ing)(?:-(?:buttons?|links|bar|tools))?"
    r"|(?:(?:left|right|primary|secondary)-)?sidebar(?:-(?:left|right|primary|secondary))?|(?:(?:site|page|main|global)-)?(?:footer|nav|navigation|menu)|site-header"
    r"|social(?:-(?:links|share|sharing|icons|media|buttons))?|sponsor\w*|subscribe|widget(?:-area)?",
    re.I,
)


def named(name: str, attributes: str, marked: bool) -> str | None:
    """What an element's names say that it holds, if that isn't main text: "comments" or "other"."""
    found = None
    for m in _NAMES.finditer(attributes):
        # ids in an article are link targets named after its topics
        topic = marked and name == "section" and m[1].lower() == "id"
        for word in (m[2] or m[3] or m[4] or "").split():
            if COMMENTS.fullmatch(word):
                return "comments"
            if not topic and NAMED.fullmatch(word):
                found = "other"
    return found


def lines_of(html: str, kept: tuple[str, ...] = ("main",)) -> tuple[bool, list[str]]:
    """Whether the page marks its main part, and the text blocks of that part or of the whole page.

    Elements named in ``kept`` are main text even in an element that would be dropped.
    """
    main: list[str] = []
    other: list[str] = []
    block: list[str] = []
    stack: list[str] = []  # the open elements
    opened: Counter[str] = Counter()
    dropped = marked = 0  # how many are open down to the one that is left out, or that holds the main text
    comments = found = passed_over = False
    at = 0

    def flush():
        if block:
            text = " ".join("".join(block).split())
            if text:
                (main if marked else other).append(text)
            block.clear()

    def text(piece: str):
        if piece and not dropped:
            block.append(unescape(piece) if "&" in piece else piece)

    def close(names, bounds):
        """Ends the innermost open element of ``names``, unless one of ``bounds``, or for None any block, is open inside it."""
        nonlocal dropped, marked
        if not any(opened[n] for n in names):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i] in names:
                opened.subtract(stack[i:])
                del stack[i:]
                if dropped > i:
                    dropped = 0
                if marked > i:
                    flush()
                    marked = 0
                return
            if stack[i] not in INLINE if bounds is None else stack[i] in bounds:
                return

    for m in _MARKUP.finditer(html):
        text(html[at : m.start()])
        at, name = m.end(), m["name"]
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            flush()
        if m["end"]:
            close((name,), None if name in INLINE else ("table",) if name in ("td", "th", "tr", "tbody", "thead", "tfoot", "caption") else () if name == "table" else CELLS)
            continue
        if name in ENDS_P:
            close(("p",), None)
        if name in SIBLINGS:
            close(*SIBLINGS[name])
        if name in EMPTY:
            continue
        stack.append(name)
        opened[name] += 1
        part = name in ("article", "main")
        remark = name == "article" and (dropped and comments or named(name, m["attributes"], False) == "comments")
        if part and not marked and name in kept and not remark:
            dropped = 0
        elif dropped:
            passed_over |= part and not marked and not comments
            continue
        elif name not in ("html", "body") and name not in HEADINGS:
            holds = m["attributes"] and named(name, m["attributes"], marked > 0)
            if holds or name in DROPPED or name == "header" and not marked:
                flush()
                dropped, comments = len(stack), holds == "comments"
                passed_over |= part and not marked and not comments
                continue
        if part and not marked:
            flush()
            marked, found = len(stack), True
    text(html[at:])
    flush()
    if passed_over and not found and "article" not in kept:
        # the only articles are in elements that were left out: such an element may hold the main text
        again = lines_of(html, ("main", "article"))
        if sum(map(len, again[1])) > sum(map(len, other)):
            return again
    return found, main if found else other


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    where = defaultdict(list)
    for j, line in enumerate(b):
        where[line].append(j)
    ends: list[int] = []  # the least end in b of a common subsequence of each length
    tips: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            tip = (i, tips[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                tips.append(tip)
            else:
                ends[k], tips[k] = j, tip
    found, tip = set(), tips[-1] if tips else None
    while tip:
        found.add(tip[0])
        tip = tip[1]
    return found


def own_lines(lines: list[str], neighbour: list[str] | None) -> list[str]:
    shared = common_lines(lines, neighbour or [])
    return lines if len(shared) == len(lines) else [x for i, x in enumerate(lines) if i not in shared]


def _host(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[^/]*//)?([^/?#]*)", 1)


def with_neighbours(pages: DataFrame) -> DataFrame:
    """Rows of ``pages`` (page_id, url, lines) with their host and ``neighbour``, the lines of the page beside them there."""
    url = F.coalesce("url", F.lit(""))
    path = F.regexp_extract(url, r"^(?:[^/]*//)?[^/?#]*([^?#]*)", 1)
    placed = materialize(bucketed_positions(pages.withColumn("host", _host(F.col("url"))), ["host"], [path, url, F.col("page_id")]), "page-order")
    # the neighbour is the page before; the first page of a host takes the second
    before = placed.select("host", (F.col("_pos") + 1).alias("_pos"), F.col("lines").alias("neighbour"))
    second = placed.where("_pos = 1").select("host", F.lit(0).cast(placed.schema["_pos"].dataType).alias("_pos"), F.col("lines").alias("neighbour"))
    return placed.join(before.union(second), ["host", "_pos"], "left").select("page_id", "url", "host", "lines", "neighbour")


def site_notices(articles: DataFrame) -> DataFrame:
    """(host, notices): hashes of the lines that nearly all different articles of a host repeat.

    ``articles`` has page_id, url and lines. Copies of an article count once, and
    what near copies have in common doesn't count.
    """

    def compare(batches):
        for b in batches:
            shared = []
            for lines, neighbour in zip(b["lines"].to_pylist(), b["neighbour"].to_pylist()):
                places = common_lines(lines, neighbour or [])
                shared.append([lines[i] for i in places] if 2 * len(places) <= len(lines) else [])
            yield pa.RecordBatch.from_arrays([b["host"], b["article"], pa.array(shared, pa.list_(pa.int64()))], ["host", "article", "shared"])

    hashed = articles.where("size(lines) > 0").select("page_id", "url", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"))
    paired = with_neighbours(hashed).select("host", F.xxhash64("lines").alias("article"), "lines", "neighbour")
    compared = materialize(paired.mapInArrow(compare, "host string, article long, shared array<long>"), "shared-lines")
    sizes = compared.select("host", "article").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("articles"))
    repeated = compared.select("host", "article", F.explode("shared").alias("line")).distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    notices = repeated.where(F.col("n") >= NOTICE_ARTICLES).join(sizes, "host").where(F.col("n") >= NOTICE_SHARE * F.col("articles"))
    return notices.groupBy("host").agg(F.collect_list("line").alias("notices"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html)."""

    def parse(batches):
        for b in batches:
            found = [lines_of(h.as_py() or "") for h in b["html"]]
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["url"], pa.array([done or not x for done, x in found], pa.bool_()), pa.array([x for _, x in found], pa.list_(pa.string()))],
                ["page_id", "url", "marked", "lines"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = materialize(pages.select("page_id", "url", "html").mapInArrow(parse, f"page_id {kind}, url string, marked boolean, lines array<string>"), "pages")

    articles = parsed.where("marked").select("page_id", "url", "lines")
    # written, so that Spark knows how few they are and sends them to the articles
    notices = materialize(site_notices(articles), "notices")
    articles = articles.withColumn("host", _host(F.col("url"))).join(notices, "host", "left")
    own = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("notices", F.xxhash64(x)), F.lit(False)))
    articles = articles.select("page_id", "url", F.array_join(F.when(F.size(own) > 0, own).otherwise(F.col("lines")), " ").alias("text"))

    def compare(batches):
        for b in batches:
            texts = [" ".join(own_lines(a, n)) for a, n in zip(b["lines"].to_pylist(), b["neighbour"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    others = parsed.where("not marked").select("page_id", "url", "lines")
    if others.isEmpty():
        return articles
    others = with_neighbours(others).select("page_id", "url", "lines", "neighbour")
    return articles.union(others.mapInArrow(compare, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return extract(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
