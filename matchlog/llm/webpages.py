"""Main text of web pages, by the style trees of their sites.

Pages of one host share a template. Merging their element trees shows, for
every branch, how much its layout and its text vary from page to page: an
article differs everywhere, a template part repeats. Branches of low
importance are removed from each page. Parts that markup names as a menu or
the like are removed too, but never one that holds the page's article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import broadcast_if_small, stored
from matchlog.llm.urls import host_of


@dataclass(frozen=True)
class ImportanceParams:
    """A branch goes if its importance is under ``least``.

    ``layout_share`` is the weight of its layout against its text. Each
    branch starts with ``prior_pages`` pages on which it was important, so
    that a host with few pages loses nothing by chance.
    """

    least: float = 0.4
    layout_share: float = 0.1
    prior_pages: float = 5.0


# Elements whose content is never page text.
HIDDEN = frozenset("script style noscript template textarea title svg iframe object select option button canvas audio video".split())
# Elements that are not part of an article.
CHROME = frozenset("nav footer aside form menu dialog fieldset".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Words in a class or id that name a part around an article, and those that name the article.
CHROME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo "
    "promoted promotion related respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget widgets".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
MAIN_NAMES = frozenset("article content entry main post story".split())
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME = re.compile(r"[a-z]+")


# How much text counts towards being the article if it stands in a named template part.
_IN_CHROME = 0.2


@dataclass(eq=False)
class _Element:
    """``main`` is the innermost marked article around an element; ``size`` is the text that speaks for it as the page's article."""

    tag: str
    branch: str
    parent: _Element | None = None
    main: _Element | None = None
    hidden: bool = False
    chrome: bool = False
    in_chrome: bool = False
    size: float = 0.0


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    """The element that a start tag opens below ``parent``."""
    if not attributes.strip(" /\n\t\r"):
        named, role, hidden = "", "", False
    else:
        found = {k.lower(): html.unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        named, role = f"{found.get('class', '')} {found.get('id', '')}".strip().lower(), found.get("role", "").lower()
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    names = set(_NAME.findall(named))
    is_main = tag in ("article", "main") or role in ("main", "article")
    chrome = tag in CHROME or role in CHROME_ROLES or (tag == "header" and not parent.main) or (
        bool(names & CHROME_NAMES) and not is_main and tag not in ("html", "body"))
    branch = parent.branch
    if tag not in ("html", "body", "article", "main") and (named or tag in ("div", "section")) and not names & MAIN_NAMES:
        branch = f"{branch}/{tag}.{re.sub(r'[0-9]{3,}', '0', named)}"
    opened = _Element(tag, branch, parent, parent.main, parent.hidden or hidden, chrome, parent.in_chrome or chrome)
    if is_main:
        opened.main = opened
    return opened


def _keep_article(elements: list[_Element], blocks: list[tuple[str, _Element]]) -> None:
    """Settle which elements are ``in_chrome``: none that holds the article.

    The article is the marked one, or the container of paragraphs, that has
    the most text.
    """
    for text, element in blocks:
        holders = {element.main, element.parent if element.tag == "p" else None} - {None}
        for holder in holders:
            holder.size += len(text) * (_IN_CHROME if element.in_chrome else 1)
    around = max(elements, key=lambda e: e.size)
    if around.size and around.in_chrome:
        while around:
            around.chrome, around = False, around.parent
        for element in elements[1:]:
            element.in_chrome = element.chrome or element.parent.in_chrome


def page_blocks(source: str) -> list[tuple[str, str, str]]:
    """The blocks of text outside named template parts: (text, branch, tag), in page order.

    A block is a run of text between the borders of block elements, with
    character references decoded and white space turned into one space. The
    branch is the path of the named or generic containers around the block.
    """
    stack, text, blocks, at = [_Element("", "")], [], [], 0
    elements = stack[:]

    def end_block():
        if text:
            if not stack[-1].hidden and (joined := " ".join(html.unescape("".join(text)).split())):
                blocks.append((joined, stack[-1]))
            text.clear()

    while m := _MARKUP.search(source, at):
        if m.start() > at:
            text.append(source[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if tag not in INLINE:
                end_block()
            if any(e.tag == tag for e in stack):
                if tag in INLINE:
                    continue
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in HIDDEN:
            closed = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = closed.end() if closed else len(source)
            continue
        if tag in INLINE:
            text.append(" " if tag == "br" else "")
            continue
        end_block()
        if tag in VOID:
            continue
        if stack[-1].tag == "p":
            stack.pop()
        if stack[-1].tag in ENDED_BY and tag in ENDED_BY[stack[-1].tag]:
            stack.pop()
        stack.append(_opened(tag, m[3] or m[6] or "", stack[-1]))
        elements.append(stack[-1])
    text.append(source[at:])
    end_block()
    _keep_article(elements, blocks)
    return [(joined, e.branch, e.tag) for joined, e in blocks if not e.in_chrome]


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def _traits(blocks: list[tuple[str, str, str]]) -> list[dict]:
    """What a page adds to its site's tree: for each branch the hash of its layout, and of each text in it."""
    inside: dict[str, list] = {}
    for text, branch, tag in blocks:
        steps = branch.split("/")
        for i in range(2, len(steps) + 1):
            inside.setdefault("/".join(steps[:i]), []).append((text, branch + tag))
    found = []
    for branch, held in inside.items():
        found.append({"branch": branch, "is_text": False, "trait": _hash(*[layout for _, layout in held])})
        found += [{"branch": branch, "is_text": True, "trait": _hash(t)} for t in {t for t, _ in held}]
    return found


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("branch", pa.string())]))
_TRAITS = pa.list_(pa.struct([("branch", pa.string()), ("is_text", pa.bool_()), ("trait", pa.int64())]))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, the ``blocks`` of each page and its ``traits``."""

    def parse(batches):
        for batch in batches:
            parsed = [page_blocks(source or "") for source in batch.column(3).to_pylist()]
            blocks = [[{"text": t, "branch": b} for t, b, _ in page] for page in parsed]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(blocks, _BLOCKS), pa.array(map(_traits, parsed), _TRAITS)],
                                             ["page_id", "url", "host", "blocks", "traits"])

    return pages.select(F.col("page_id").cast("bigint"), "url", host_of(F.col("url")).alias("host"), "html").mapInArrow(
        parse, "page_id bigint, url string, host string, blocks array<struct<text:string,branch:string>>, "
               "traits array<struct<branch:string,is_text:boolean,trait:bigint>>")


def unimportant_branches(parsed: DataFrame, params: ImportanceParams = ImportanceParams()) -> DataFrame:
    """The branches to remove, an array for each ``host`` that has any.

    Of a branch on m pages, the layout's importance is the entropy of its
    layouts to base m, and the text's is one less the mean entropy with which
    each text spreads over pages, log k / log m for a text on k pages.
    """
    counted = (parsed.filter("host <> ''").select("host", F.explode("traits").alias("t"))
               .groupBy("host", "t.branch", "t.is_text", "t.trait").agg(F.count("*").cast("double").alias("k")))
    k, text = F.col("k"), F.col("is_text")
    sums = counted.groupBy("host", "branch").agg(
        F.sum(F.when(~text, k)).alias("m"), F.sum(F.when(~text, k * F.log(k))).alias("layouts"),
        F.sum(F.when(text, k)).alias("texts"), F.sum(F.when(text, k * F.log(k))).alias("repeats")).filter("m > 1")
    m = F.col("m")
    layout = 1 - F.col("layouts") / (m * F.log(m))
    content = 1 - F.col("repeats") / (F.col("texts") * F.log(m))
    importance = params.layout_share * layout + (1 - params.layout_share) * content
    return (sums.filter((importance * m + params.prior_pages) / (m + params.prior_pages) < params.least)
            .groupBy("host").agg(F.collect_set("branch").alias("removed")))


def extract_text(pages: DataFrame, params: ImportanceParams = ImportanceParams()) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored. Blocks are joined by line feeds in page order. The text is
    empty for a null or empty page and for one with nothing but template
    parts. Pages without a host belong to no site: only named parts are
    removed from them. Repeated rows are returned as often as they come.
    """
    parsed = stored(parse_pages(pages), "page-blocks")
    removed = stored(unimportant_branches(parsed, params), "removed-branches")
    gone = lambda b: F.exists("removed", lambda r: (b["branch"] == r) | F.startswith(b["branch"], F.concat(r, F.lit("/"))))
    kept = F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b: ~gone(b)))
    return (parsed.drop("traits").join(broadcast_if_small(removed, 100_000), "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text")))
