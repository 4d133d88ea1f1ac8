"""Leaf blocks of HTML pages: their text and the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|template|noscript|iframe|object|svg|math|select|textarea)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-zA-Z!?][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose start and end separate blocks of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {"li": "li", "dt": "dd dt", "dd": "dd dt", "td": "td th", "th": "td th", "tr": "tr td th", "option": "option"}


@dataclass(slots=True)
class Block:
    """A run of text within one block element."""

    text: str
    link_chars: int
    elements: tuple[str, ...]  # different open elements, the innermost last: tag, then parts of its class and id


def _element(name: str, attributes: str) -> str:
    # Plural names count like singular ones.
    parts = [p.lower().removesuffix("s") for m in _NAMES.finditer(attributes) for value in m.groups() if value for p in _PARTS.findall(value)]
    return " ".join([name, *parts])


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of ``page`` that hold text, in page order.

    Character references are decoded and white space becomes single blanks.
    Scripts, styles, comments and drop-down lists hold no text; elements left open
    end with their parent.
    """
    blocks: list[Block] = []
    open_tags: list[str] = []
    # For each open tag the different elements up to it, so that blocks share them however deep they lie.
    elements: list[tuple[str, ...]] = [()]
    parts: list[str] = []
    link_chars = 0

    def finish() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, link_chars, elements[-1]))
        parts.clear()
        link_chars = 0

    def close(at: int) -> None:
        del open_tags[at:], elements[at + 1 :]

    position = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > position:
            run = page[position : tag.start()]
            parts.append(run)
            if "a" in open_tags:
                link_chars += len(run)
        position = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if name in BLOCK_TAGS:
            finish()
        elif name == "br":
            parts.append(" ")
        if tag["close"]:
            if name in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(name))
        elif name not in _VOID:
            if name in BLOCK_TAGS and "p" in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index("p"))
            if open_tags and open_tags[-1] in _CLOSED_BY_NEXT.get(name, "").split():
                close(len(open_tags) - 1)
            if not tag["attributes"].endswith("/"):
                open_tags.append(name)
                element, outer = _element(name, tag["attributes"]), elements[-1]
                same = outer and outer[-1] == element
                elements.append(outer if same else (*(e for e in outer if e != element), element))
    parts.append(page[position:])
    finish()
    return blocks
