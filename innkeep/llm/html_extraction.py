"""Takes the main text out of web pages by working out the template that a host's pages share.

A page's tokens are its elements, told apart by where they nest, and its text blocks.  Tokens that occur
equally often on every page of a host form a class.  A class is valid if it holds both elements and text:
text that comes and goes with an element around it is the template's, and classes nest as their elements do.
What is left fills the template's slots.  The main text is that of the article's slots; menus, adverts,
forms and the like are left out, unless most of the text lies in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import batch, keep, without
from innkeep.llm.words import column

#: Pages that a class must occur on to tell a template from chance, and their least share of the host's pages.
#: The share keeps a host's template as small as ten pages, however many it has.
SUPPORT = 3
FREQUENT = 0.1

#: A comment, a declaration or a tag; one that nothing ends reaches to the end of the page.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"\d+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = frozenset("script style template noscript iframe object svg math canvas audio video textarea title".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var wbr br".split())
_LEAF = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr figcaption hr".split()) | _INLINE
#: An opening tag ends open elements of these kinds, up to the next enclosing container.
_ENDS = {**dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                         "header hr main menu nav ol p pre section table ul".split(), frozenset(["p"])),
         "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
         "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
         "option": frozenset(["option"])}
#: Elements that never hold an article's text, others that hardly ever do, and words in names of elements that don't.
_NEVER = frozenset("head nav menu button select".split())
_ASIDE = frozenset("header footer aside form dialog".split()) | _NEVER
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification overlay pagination popup promo promoted recommended related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())

_READERS = frozenset("comment comments disqus replies".split())

_SEEN = pa.schema([("host", pa.int64()), ("page", pa.int64()), ("token", pa.int64()), ("element", pa.bool_()), ("times", pa.int64())])


@dataclass(frozen=True, slots=True)
class Element:
    """An open element: its place in the page's nesting, the outermost article element around it and the
    innermost element that looks to be beside the article (0: none), and whether it lies in a menu or
    among readers' comments."""

    tag: str = ""
    place: int = 0
    article: int = 0
    aside: int = 0
    menu: bool = False
    readers: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A text block, the element it lies in, its token, and whether it is the template's."""

    within: Element
    text: str
    token: int
    fixed: bool


@dataclass(frozen=True)
class Page:
    """The text blocks of a page, how often elements occur at each place, and what each aside lies in."""

    blocks: list[Block]
    places: Counter[int]
    asides: dict[int, int]


def _number(place: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{place} {name}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read_page(html: str, template: dict[int, int] | None = None) -> Page:
    """Read a page, without the text in its menus; `template` has the class of each token in one.

    Character references are decoded, white space is one space, and empty blocks are left out.  Markup
    may be broken: what closes nothing is ignored, what is never closed ends with its container, and a
    tag without an end is text.  Time and memory grow with the page's length, however deep it nests.
    """
    template = template or {}
    page = Page([], Counter([0]), {0: 0})
    stack = [Element()]
    tags: Counter[str] = Counter()
    # Classes of the open elements; those inside an article count for its text, the others for the rest.
    classes = Counter([(template.get(0), False)])
    text: list[str] = []

    def flush() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            within = stack[-1]
            token = _number(within.place, "=" + joined)
            fixed = token in template and classes[template[token], within.article > 0] > 0
            page.blocks.append(Block(within, joined, token, fixed))

    def count(by: int) -> None:
        element, around = stack[-1], stack[-2]
        tags[element.tag] += by
        if element.place != around.place and element.article == around.article:
            classes[template.get(element.place), element.article > 0] += by

    def close() -> None:
        if stack[-1].tag not in _INLINE or stack[-1].aside != stack[-2].aside:
            flush()
        count(-1)
        stack.pop()

    at = opened = 0
    while found := _TAG.search(html, at):
        if found.start() > at and not stack[-1].menu:
            text.append(unescape(html[at:found.start()]))
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag and not found[4]:
            at = found.start()
            break
        at = found.end()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in _UNREAD and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in _INLINE:
            flush()
        if closing:
            if tags[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        ends = _ENDS.get(tag, ())
        if any(tags[one] for one in ends):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    while len(stack) > i:
                        close()
                    break
                if stack[i].tag not in _LEAF:
                    break
        if tag in _VOID or attributes.endswith("/") and tag in _INLINE:
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        words = frozenset(_WORD.findall(names)) if names and tag not in ("html", "body") else frozenset()
        around = stack[-1]
        opened += 1
        place, aside = around.place, around.aside
        if tag not in _LEAF:
            # Numbers in names tell pages apart, not elements.
            place = _number(place, f"{tag}.{_NUMBER.sub('', names)}")
            page.places[place] += 1
        if tag in _ASIDE or not words.isdisjoint(_ASIDE_NAMES):
            flush()
            page.asides[opened] = aside
            aside = opened
        stack.append(Element(tag, place, around.article or (opened if tag == "article" else 0), aside,
                             around.menu or tag in _NEVER, around.readers or not words.isdisjoint(_READERS)))
        count(1)
    if not stack[-1].menu:
        text.append(unescape(html[at:]))
    flush()
    return page


def without_asides(page: Page, blocks: list[Block]) -> list[Block]:
    """Blocks that aren't beside the article.

    A name or a tag alone doesn't tell: what holds most of the articles' text, or of all text on a page
    without articles, counts as any other element, and so does what is around it.  Readers' comments only
    do so where there is nothing else.
    """
    among = [b for b in blocks if b.within.article] or blocks
    chars: Counter[int] = Counter()
    for b in [b for b in among if not b.within.readers] or among:
        chars[b.within.aside] += len(b.text)
    aside = max(chars, key=chars.__getitem__, default=0)
    around = {0}
    while aside:
        around.add(aside)
        aside = page.asides[aside]
    return [b for b in blocks if b.within.aside in around]


def in_article(blocks: list[Block]) -> list[Block]:
    """The blocks of the only article element, if it holds at least half of the text; else all."""
    inside = [b for b in blocks if b.within.article]
    whole = len({b.within.article for b in inside}) == 1 and 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in blocks)
    return inside if whole else blocks


def host_of(url: Column) -> Column:
    """The host of a url in lower case; empty without one."""
    return F.lower(F.coalesce(F.nullif(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), F.lit("")))


def templates(pages: DataFrame) -> DataFrame:
    """host and template: the valid classes of each host's tokens, from pages with host, page and html.

    A class is known by how many pages it is on and by two sums over them, of numbers for the page and the
    times it occurs there; so no list of a host's pages is ever held.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for host, number, html in zip(*(column(rows, c).to_pylist() for c in ("host", "page", "html")), strict=True):
                page = read_page(html or "")
                out += [(host, number, token, True, times) for token, times in page.places.items()]
                out += [(host, number, token, False, times) for token, times in Counter(b.token for b in page.blocks).items()]
            if out:
                yield batch(_SEEN, *zip(*out, strict=True))

    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= SUPPORT)
    mark = F.xxhash64("page", "times")
    low, high = mark.bitwiseAND(0x7FFFFFFF), F.shiftrightunsigned(mark, 33)
    tokens = pages.mapInArrow(read, "host long, page long, token long, element boolean, times long").groupBy("host", "token").agg(
        F.count("*").alias("on"), F.sum(low).alias("low"), F.sum(high).alias("high"), F.first("element").alias("element"))
    classes = tokens.where(F.col("on") >= SUPPORT).groupBy("host", "on", "low", "high").agg(
        F.collect_list("token").alias("tokens"), F.bool_or("element").alias("elements"), F.bool_and("element").alias("only_elements"))
    valid = classes.where("elements AND NOT only_elements").join(sizes, "host").where(F.col("on") >= FREQUENT * F.col("pages"))
    return valid.groupBy("host").agg(F.collect_list("tokens").alias("template"))


def article(html: str | None, template: list[list[int]] | None) -> str:
    """A page's main text, one block on each line; a page that is all template keeps its text.

    A slot is an element, and stays whole: where some of its text isn't the template's, the rest may repeat by chance.
    """
    page = read_page(html or "", {token: i for i, tokens in enumerate(template or ()) for token in tokens})
    filled = {b.within.place for b in page.blocks if not b.fixed}
    slots = [b for b in page.blocks if b.within.place in filled] or page.blocks
    return "\n".join(b.text for b in in_article(without_asides(page, slots)))


def main_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of `pages` (page_id, url, html), with the article's `text` behind them.

    Pages without a host in their url form a group of their own, and repeated rows count as pages.  A host
    of one or two pages shows no template.  A null or empty page has an empty text.  A column named text,
    in any case, gives way.
    """
    rows = without(pages, ["text"]).withColumn("__host", F.xxhash64(host_of(F.col("url"))))
    found = keep(templates(rows.select(F.col("__host").alias("host"), F.xxhash64("page_id", "url", "html").alias("page"), "html")),
                 "templates")  # written, so that Spark knows its size when it joins
    joined = rows.join(found.select(F.col("host").alias("__host"), F.col("template").alias("__template")), "__host", "left").drop("__host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [article(*row) for row in zip(*(part[c].to_pylist() for c in ("html", "__template")), strict=True)]
            kept = part.drop_columns(["__template"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], names=[*kept.schema.names, "text"])

    return joined.mapInArrow(extract, joined.drop("__template").withColumn("text", F.lit("")).schema)
