"""The main text of web pages, by classifying blocks in two passes.

A page is cut into blocks, the texts between block-level tags.  Blocks inside
elements that never hold the article (menus, page footers, scripts and so on)
are dropped.  So are forms and elements with telling words in their class, id or
role, unless they hold the page's articles or most of its text: wrappers of whole
pages have such names too.

First pass: a block is boilerplate when much of it is link text, and main text
when it is long and rich in common words; other long blocks are boilerplate
outside an article element and main text inside one.  Where no long block of a page
has common words, its language is not known, and long blocks are main text.  Short
blocks stay open, and so do headings and sentences of an article that are mostly link:
only lists of links are boilerplate there.
Second pass: an open block takes the label of the nearest decided block of its
region (inside or outside an article element), main text on a tie; a region
without any decided block is main text inside an article element only.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_LINK_SHARE = 0.4
LONG_CHARS = 70
MIN_COMMON_SHARE = 0.2

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the their there
    they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nicht sich sie sind so und
    von war wie wird zu
    au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous on ou par pas pour que qui sa
    se son sont sur un une vous
    al como con del el ella en es esta fue ha las lo los más no o para pero por se su sus un una y ya
""".split())

# Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template iframe svg canvas object select textarea button audio video title".split())
# Elements that hold no part of an article; a header counts as one only outside an article element.
ASIDE = frozenset("head nav footer aside menu dialog header".split())
ARTICLE = frozenset(["article", "main"])
# Elements whose names say nothing about their content.
NAMED_FREELY = ARTICLE | {"html", "body"}
BLOCK = ASIDE | ARTICLE | frozenset("""
    address blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr html
    legend li ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
LIST_ITEMS = frozenset(["li", "dt", "dd"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose start ends an open one of these; any block ends an open paragraph.
SIBLINGS = {"body": ("head",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
            "th": ("td", "th")}

# A tag or quoted value without an end reaches to the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|
    <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Words that mark menus, adverts, notices, comments and the like when a class, id or role is made of them.
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disclaimer footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    notification paywall popup promo promotion recommended related replies search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget
""".split())
# Words that say nothing more beside them.
PLAIN_WORDS = frozenset("""
    area articles bar block bottom box buttons container content global header icons inner item items left links list main
    outer overlay page panel posts primary right row secondary section site slot stories top unit wrap wrapper
""".split())
# A list has links as its items, or this many in one block.
LISTED_LINKS = 3


@dataclass
class Block:
    text: str
    link_chars: int
    in_article: bool
    links_listed: bool = False


@dataclass
class Doubtful:
    """An open or closed element that is hidden unless it holds the page's articles or most of its text."""
    outer: Doubtful | None
    in_article: bool
    holds_article: bool = False
    chars: int = 0
    # How many doubtful elements that hold an article are around a text in this one.
    level: int = 0
    hidden: bool = False


@dataclass
class Part:
    text: str
    chars: int
    linked: bool
    doubtful: Doubtful | None


def hide(doubtful: list[Doubtful], blocks: list[tuple[list[Part], bool]]) -> None:
    """Set ``hidden`` of all doubtful elements, listed in the order of their start.

    Those that hold articles stay down to the level where most article text
    is; comments or related stories that are articles themselves lie deeper.
    Beside articles, even an element with most of the page's text is hidden.
    """
    for element in doubtful:
        element.level = element.holds_article + (element.outer.level if element.outer else 0)
    levels: Counter[int] = Counter()
    total = 0
    for parts, in_article in blocks:
        for part in parts:
            total += part.chars
            if part.doubtful:
                part.doubtful.chars += part.chars
            if in_article:
                levels[part.doubtful.level if part.doubtful else 0] += part.chars
    for element in reversed(doubtful):
        if element.outer:
            element.outer.chars += element.chars
    main_level = max(levels, key=lambda level: (levels[level], level), default=0)
    for element in doubtful:
        holds_main = (element.holds_article and element.level <= main_level
                      or 2 * element.chars > total and (element.in_article or not levels))
        element.hidden = not holds_main or element.outer is not None and element.outer.hidden


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, without those inside silent, aside or hidden doubtful elements."""
    found: list[tuple[list[Part], bool]] = []
    lists: list[bool] = []
    parts: list[Part] = []
    all_doubtful: list[Doubtful] = []
    # Open elements as (tag, hidden, in article, innermost doubtful element); links as the number of open ones.
    stack: list[tuple[str, bool, bool, Doubtful | None]] = []
    n_open: Counter[str] = Counter()
    links = n_links = at = 0
    outside = (False, False, None)
    hidden, in_article, doubtful = outside

    def add(raw: str) -> None:
        if raw and not hidden:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(Part(text, sum(map(len, text.split())), links > 0, doubtful))

    def end_block() -> None:
        nonlocal parts, n_links
        if parts:
            found.append((parts, in_article))
            lists.append(n_links >= LISTED_LINKS or bool(stack) and stack[-1][0] in LIST_ITEMS)
            parts = []
        n_links = 0

    while tag := MARKUP.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if name == "a":
            links = 0 if closing else 1
            n_links += links
        elif name == "br":
            add(" ")
        if name in BLOCK:
            end_block()
        if not name or name in VOID:
            continue
        if closing:
            # An inline end tag does not reach out of the block that it stands in.
            for i in range(len(stack) - 1 if n_open[name] else -1, -1, -1):
                if stack[i][0] == name:
                    n_open.subtract(tag for tag, *_ in stack[i:])
                    del stack[i:]
                    break
                if name not in BLOCK and stack[i][0] in BLOCK:
                    break
        elif name in SILENT:
            end = re.compile(rf"</{name}(?:\s[^>]*)?>|\Z", re.I).search(page, at)
            at = end.end()
        else:
            aside = name in ASIDE and not (name == "header" and in_article)
            doubted = name == "form" or name not in NAMED_FREELY and named_aside(tag[3])
            if name in BLOCK:
                if stack and (stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(name, ())):
                    n_open[stack.pop()[0]] -= 1
                    hidden, in_article, doubtful = stack[-1][1:] if stack else outside
            elif not doubted:
                continue
            if doubted and not hidden:
                doubtful = Doubtful(doubtful, in_article)
                all_doubtful.append(doubtful)
            if name in ARTICLE and not hidden:
                holder = doubtful
                while holder and not holder.holds_article:
                    holder.holds_article = True
                    holder = holder.outer
            n_open[name] += 1
            stack.append((name, hidden or aside, in_article or name in ARTICLE, doubtful))
        hidden, in_article, doubtful = stack[-1][1:] if stack else outside
    add(page[at:])
    end_block()

    hide(all_doubtful, found)
    blocks = []
    for (parts, in_article), listed in zip(found, lists):
        shown = [p for p in parts if not (p.doubtful and p.doubtful.hidden)]
        if text := " ".join("".join(p.text for p in shown).split()):
            blocks.append(Block(text, sum(p.chars for p in shown if p.linked), in_article, listed))
    return blocks


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role in a tag is made of aside words, with at most plain ones beside them."""
    for names in NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(names).lower().split():
            words = set(re.split(r"[_\-\d]+", name)) - {""}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
                return True
    return False


def common_share(text: str) -> float:
    """The share of frequent function words in a text."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in COMMON_WORDS for w in words) / len(words)


def first_label(block: Block, known_language: bool = True) -> bool | None:
    """Main text (true), boilerplate (false) or open (none), from the block alone."""
    chars = len(block.text) - block.text.count(" ")
    if block.link_chars > MAX_LINK_SHARE * chars:
        return None if block.in_article and not block.links_listed else False
    if len(block.text) < LONG_CHARS:
        return None
    return block.in_article or not known_language or common_share(block.text) >= MIN_COMMON_SHARE


def keep_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are main text, after open blocks took the label of their nearest decided neighbour."""
    known = any(len(b.text) >= LONG_CHARS and common_share(b.text) >= MIN_COMMON_SHARE for b in blocks)
    labels = [first_label(b, known) for b in blocks]
    kept = [bool(label) for label in labels]
    for region in (True, False):
        decided = [i for i, b in enumerate(blocks) if b.in_article == region and labels[i] is not None]
        for i, block in enumerate(blocks):
            if labels[i] is None and block.in_article == region:
                at = bisect_left(decided, i)
                near = decided[max(0, at - 1):at + 1]
                gap = min((abs(i - j) for j in near), default=0)
                kept[i] = any(labels[j] for j in near if abs(i - j) == gap) if near else region
    return kept


def main_text(page: str | None) -> str:
    """The main text of one page, a line for each block; empty for null, empty or text-free pages."""
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, keep in zip(blocks, keep_blocks(blocks)) if keep)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Replace the column ``html`` of ``pages`` by the page's main text as column ``name``.

    An existing column ``name`` is replaced; other columns and repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield batch.drop_columns(["html"]).append_column(name, texts)

    pages = pages.select(*[c for c in pages.columns if c != name or c == "html"])
    schema = pages.drop("html").schema.add(name, "string")
    return pages.mapInArrow(run, schema)
