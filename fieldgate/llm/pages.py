"""Extracting the main text of web pages with two passes of block rules.

A page is cut into blocks of text at its block-level tags.  The first pass
decides each block by its place in the markup, its length, its share of stop
words and its share of linked text.  Blocks too short to tell are left open,
and the second pass gives them the label of their nearest decided neighbours.
A block in an article may hold more links, and is left open where it has few
stop words; the rules judge it like any other block otherwise.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.sources.tables import read_table

#: frequent function words of the languages pages are expected in
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his if in into is it its not of on or she that the their they this to was we were which who will with you "
    "aber als am auch auf aus bei das dem den der des die durch ein eine einen einer es für hat im ist mit nach nicht oder sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ont ou où par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con cuando del desde el ella en entre era es esta este fue ha hay la las lo los más muy no o para pero por que se ser sin sobre su sus también un una y ya".split()
)
#: tags that hold no text of the page
UNREAD = frozenset("script style title textarea noscript template iframe svg math canvas object audio video".split())
#: tags and class or id words of what surrounds an article
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog button select".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: tags whose end tag may be missing: which open tags a new one ends, and the tags beyond which it ends none
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}
SHORT, LONG = 70, 200
LINKED, LINKED_IN_ARTICLE, FEW_STOPS, MANY_STOPS = 0.33, 0.67, 0.2, 0.3

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)""", re.DOTALL)
_PLAIN_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    linked: int = 0
    in_article: bool = False
    is_furniture: bool = False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    open: list[tuple[str, str]] = field(default_factory=list)  # name and role of every open tag; both empty once ended inside another
    places: defaultdict[str, list[int]] = field(default_factory=lambda: defaultdict(list))  # where in `open` a name stands
    roles: Counter[str] = field(default_factory=Counter)

    def text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self.parts.append(text)
            self.linked += len(text) if self.in_link else 0

    def close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.roles["article"] > 0, self.roles["furniture"] > 0))
        self.parts, self.linked = [], 0

    def tag(self, closing: bool, name: str, attributes: str) -> None:
        is_block = name in BLOCK_TAGS or name in FURNITURE_TAGS
        if is_block:
            self.close_block()
            self.in_link = False
        elif name == "br":
            self.parts.append(" ")
        if name == "a":
            self.in_link = not closing
        if closing:
            if self.places[name]:
                self.end(self.places[name][-1], is_block)
            return
        if is_block:  # a paragraph holds no other block
            self.end_last(("p",), ("button",))
        if name in ENDED_BY:
            self.end_last(*ENDED_BY[name])
        if name not in VOID_TAGS:
            role = "" if self.roles["furniture"] else "furniture" if is_furniture(name, attributes) else "article" if name in ARTICLE_TAGS and not has_furniture_name(attributes) else ""
            if role:
                self.close_block()
                self.roles[role] += 1
            self.places[name].append(len(self.open))
            self.open.append((name, role))

    def end_last(self, names: tuple[str, ...], limits: tuple[str, ...]) -> None:
        """End the last open tag of some names unless one of `limits` was opened in it."""
        at, limit = (max((self.places[n][-1] for n in some if self.places[n]), default=-1) for some in (names, limits))
        if at > limit:
            self.end(at, True)

    def end(self, at: int, with_content: bool) -> None:
        """End an open tag; a block ends all that is still open in it."""
        ended = range(len(self.open) - 1, at - 1, -1) if with_content else (at,)
        for i in ended:
            name, role = self.open[i]
            if role:
                self.close_block()
                self.roles[role] -= 1
            if name:
                self.places[name].pop()
            self.open[i] = ("", "")
        if with_content:
            del self.open[at:]


def is_furniture(name: str, attributes: str) -> bool:
    """Whether a tag opens something other than the page's text, by its name or its class and id words."""
    if name in FURNITURE_TAGS:
        return True
    if not attributes or name in ("html", "body", *ARTICLE_TAGS) and "comment" not in attributes:
        return False
    return has_furniture_name(attributes)


def has_furniture_name(attributes: str) -> bool:
    named = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    return not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", named))


def page_blocks(page: str) -> list[Block]:
    """All blocks of text of a page, in order, with white space collapsed and references decoded.

    Broken markup is read in one pass too.  A `<` that no `>` follows is text.
    After a quote that is never closed, quotes hide no `>` any more; a comment
    that is never closed takes the rest of the page.
    """
    reader, at, token_at = _Reader(), 0, _TOKEN
    last = page.rfind(">") + 1
    while token := token_at.search(page, at, last):
        if token[2] and not token[4]:
            token_at = _PLAIN_TOKEN
            continue
        reader.text(page[at : token.start()])
        at = token.end()
        if token[2]:
            name = token[2].lower()
            if name in UNREAD:
                if not token[1] and not token[3].endswith("/"):
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
                    at = end.end() if end else len(page)
            else:
                reader.tag(bool(token[1]), name, token[3])
        elif token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(page)
    comment = page.find("<!--", at)
    reader.text(page[at : comment if comment >= 0 else len(page)])
    reader.close_block()
    return reader.blocks


def is_set_apart(block: Block) -> bool:
    """Whether markup or links tell that a block is no main text."""
    return block.is_furniture or block.linked > (LINKED_IN_ARTICLE if block.in_article else LINKED) * len(block.text)


def decide(block: Block) -> bool | None:
    """First pass: main text or not, or None for a block that only its neighbours can tell."""
    if is_set_apart(block):
        return False
    if len(block.text) < SHORT:
        return None
    words = _WORDS.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if stops >= (FEW_STOPS if len(block.text) >= LONG else MANY_STOPS):
        return True
    return None if block.in_article else False


def nearest_labels(labels: list[bool | None]) -> list[tuple[bool | None, bool | None]]:
    """For each place the nearest decided label before and after it, or its own."""
    before, after = labels[:], labels[:]
    for i in range(1, len(labels)):
        before[i] = labels[i] if labels[i] is not None else before[i - 1]
        after[-i - 1] = labels[-i - 1] if labels[-i - 1] is not None else after[-i]
    return list(zip(before, after, strict=True))


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Both passes: whether each block is main text.

    An open block is left out if a neighbour is no main text; in an article,
    only if the neighbours on both sides are in one too and are no main text.
    Where the first pass finds no main text at all, neighbours tell nothing,
    and all that is not set apart counts.
    """
    first = [decide(b) for b in blocks]
    if True not in first:
        return [not is_set_apart(b) for b in blocks]
    around = nearest_labels(first)
    inside = nearest_labels([x if b.in_article and not b.is_furniture else None for b, x in zip(blocks, first, strict=True)])
    return [
        x if x is not None else near != (False, False) if b.in_article else False not in far
        for b, x, near, far in zip(blocks, first, inside, around, strict=True)
    ]


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty for a missing page or one without any."""
    blocks = page_blocks(page or "")
    return "\n".join(b.text for b, good in zip(blocks, label_blocks(blocks), strict=True) if good)


def with_main_text(pages: DataFrame, out_col: str, html_col: str = "html") -> DataFrame:
    """Add the main text of every whole page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = with_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), "text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
