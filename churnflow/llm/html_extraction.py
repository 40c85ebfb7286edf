"""The main text of web pages, found by the ratios of their tag paths.

A page is cut into blocks of text, each with the path of tags from the root to it.  Blocks
with one path play the same role in a page, so text length and punctuation are averaged over
each path.  The two series are smoothed along the page, which lets a heading or a short
paragraph gain from the text around it, and multiplied.  The parts of the page with a path
that reaches a share of the best value hold the content; all they say is kept, short or long,
unless it is mostly links.  A part is an ``article`` or ``main`` element, or in pages without
one the element around a block.  Menus, forms, adverts and the like never count.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import WHITE_SPACE

# Share of the best smoothed value that makes a path content, and of link text that rules it out.
LEAST_SHARE = 0.2
MOST_LINKS = 0.5
# Weight of each neighbour of a block in smoothing.
NEIGHBOUR = 0.25

# Elements inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; none of it is text of the page.
RAW = set("iframe noembed noframes noscript script style textarea title xmp".split())
# Elements that never hold main text.
UNWANTED = set("aside audio button canvas datalist dialog footer form menu nav object select svg template video".split())
# The same, by the words of class, id or role.
UNWANTED_WORDS = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
                     "complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation "
                     "newsletter notice notices pagination popup promo promotion related search share sharing sidebar signup "
                     "social sponsor sponsored subscribe toolbar widget".split())
MAIN = {"article", "main"}
# Elements that end when one of the same group starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select"}

# Quotes count only after an equals sign.  A tag or quote that never ends reaches to the end of the page.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# White space that is not a single blank already.
SPACES = re.compile(f" [{WHITE_SPACE}]+|[{WHITE_SPACE[:-1]}][{WHITE_SPACE}]*")
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``, which has ``html``.

    ``text`` has one line for each block of the article, in page order, with character
    references decoded and white space as single blanks.  A null or empty page and one without
    main text give an empty text.  Repeated rows stay, an empty table gives no rows, other
    columns are ignored.
    """
    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text_of(page or ""))

    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


@dataclass
class Block:
    """Text between two block-level tags; ``part`` is the path of the part it belongs to."""

    path: str
    part: str
    declared: bool
    text: str
    links: int


def main_text_of(page: str) -> str:
    blocks = text_blocks(page)
    content = content_paths(blocks)
    return "\n".join(b.text for b in blocks if b.path in content)


def content_paths(blocks: list[Block]) -> set[str]:
    """The tag paths that hold the main text."""
    sums = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for b in blocks:
        s = sums[b.path]
        s[0] += 1
        s[1] += len(b.text)
        s[2] += len(PUNCTUATION.findall(b.text))
        s[3] += b.links
    ratios = [(s[1] / s[0], 1 + s[2] / s[0]) for s in (sums[b.path] for b in blocks)]
    for i, b in enumerate(blocks):
        # Only text of the same part lends its weight.
        before, after = [ratios[k] if 0 <= k < len(blocks) and blocks[k].part == b.part else ratios[i] for k in (i - 1, i + 1)]
        length, marks = [(1 - 2 * NEIGHBOUR) * y + NEIGHBOUR * (x + z) for x, y, z in zip(before, ratios[i], after)]
        sums[b.path][4] += length * marks / sums[b.path][0]
    readable = {b.path: b for b in blocks if sums[b.path][3] <= MOST_LINKS * sums[b.path][1]}
    if any(b.declared for b in readable.values()):
        readable = {path: b for path, b in readable.items() if b.declared}
    least = LEAST_SHARE * max((sums[path][4] for path in readable), default=0)
    good = {path for path in readable if sums[path][4] >= least}
    # Nearly everything lies in the body, so it is no part of its own.
    parts = tuple({readable[path].part + "/" for path in good} - {"/", "/html/", "/html/body/", "/body/"})
    return good | {path for path in readable if path.startswith(parts)}


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that may be main text, in page order."""
    blocks: list[Block] = []
    # Open block elements: name, path, unwanted, path of the declared part around it.
    stack = [("", "", False, "")]
    parts: list[str] = []
    links, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal links
        if parts:
            text = SPACES.sub(" ", html.unescape("".join(parts))).strip(" ")
            if text:
                _, path, _, part = stack[-1]
                blocks.append(Block(path, part or path.rpartition("/")[0], bool(part), text, links))
            parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1][2]:
            parts.append(text)
            if in_link:
                links += len(text)

    def close(depth: int) -> None:
        flush()
        del stack[depth:]

    def innermost(names: set[str], scopes: set[str]) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                return depth
            if stack[depth][0] in scopes:
                break
        return 0

    while True:
        tag = TAG.search(page, at)
        add(page[at:tag.start()] if tag else page[at:])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                add(" ")
            continue
        if tag[1]:
            depth = innermost({name}, set())
            if depth:
                close(depth)
            else:
                flush()
            continue
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        flush()
        if name in VOID:
            continue
        for names, scopes in (({"p"}, set()), (CLOSED_BY.get(name, set()), SCOPES)):
            depth = innermost(names, scopes)
            if depth:
                close(depth)
        _, path, unwanted, part = stack[-1]
        words = {w.lower() for value in NAMES.findall(tag[3]) for w in WORD.findall(value)} if tag[3] else ()
        path = f"{path}/{'.'.join([name, *sorted(words)])}" if name not in ("html", "body") else f"{path}/{name}"
        if name in MAIN and not part:
            part = path
        elif name not in ("html", "body"):
            unwanted = unwanted or name in UNWANTED or name == "header" and not part or not UNWANTED_WORDS.isdisjoint(words)
        stack.append((name, path, unwanted, part))
    flush()
    return blocks
