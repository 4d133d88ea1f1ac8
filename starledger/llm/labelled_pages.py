"""Labelled web pages to train the main-text field on, composed from common layouts."""

from __future__ import annotations

import random

from starledger.llm.page_blocks import Block, leaf_blocks

#: Stands in front of main text while a page is composed, and tells its label.
_MARK = "\ue000"

#: Elements that hold an article.
BODIES = (
    "<article>{}</article>", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
    '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post-body entry-content">{}</div>',
    '<section class="article-body">{}</section>', '<div itemprop="articleBody">{}</div>', '<div class="story text">{}</div>',
    '<table><tr><td class="text">{}</td></tr></table>', "<div>{}</div>",
)
#: Elements around or within an article that aren't part of it.
ASIDES = (
    "<nav><ul>{menu}</ul></nav>", '<div class="menu navbar"><ul>{menu}</ul></div>', '<ul id="breadcrumbs">{menu}</ul>',
    "<header><div>{short}</div></header>", '<div class="header site-header"><p>{short}</p></div>',
    "<aside><h3>{short}</h3><p>{long}</p></aside>", '<div class="sidebar widget"><p>{long}</p></div>',
    '<div class="ad">{long}</div>', '<div class="ads advert advertisement">{short}</div>', '<div class="banner promo sponsored"><p>{long}</p></div>',
    '<div class="cookie-notice consent">{long}</div>', '<div class="notice alert" role="alert"><p>{long}</p></div>', '<div id="popup" class="modal overlay">{short}</div>',
    '<section id="comments" class="comments"><h3>{short}</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></section>',
    '<ol class="commentlist"><li class="comment reply"><p>{long}</p></li></ol>', '<article class="comment"><p>{long}</p></article>',
    '<div class="reader-responses discussion"><p>{long}</p></div>',
    '<form><label>{short}</label><button>{short}</button></form>', '<form class="newsletter subscribe signup login search"><p>{long}</p><button>{short}</button></form>',
    '<div class="share social"><a href="#">{short}</a></div>', '<div class="related more recommended"><ul>{menu}</ul></div>',
    "<footer>© {long}</footer>", "<footer><p>{short}</p></footer>", '<div class="footer copyright">© {short}</div>',
)
_WORDS = "ro ta mi ne sol ker van dis pu al en or ga the de la und que".split()


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choices(_WORDS, k=draw.randint(1, 3))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice((".", ".", ""))


def _aside(draw: random.Random) -> str:
    out = draw.choice(ASIDES)
    for slot, least, most in (("{short}", 1, 5), ("{long}", 4, 60)):
        while slot in out:
            out = out.replace(slot, _words(draw, least, most), 1)
    return out.replace("{menu}", "".join(f'<li><a href="#">{_words(draw, 1, 3)}</a></li>' for _ in range(draw.randint(2, 7))))


def _article(draw: random.Random) -> str:
    """Headings, paragraphs, lists, quotes and tables of any length, with asides now and then."""
    parts = [f"<h1>{_MARK}{_words(draw, 1, 12)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 9)):
        text = _MARK + _words(draw, 1, draw.choice((4, 30, 120)))
        shape = draw.choices(
            ("<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<p><a href='#'>{}</a></p>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"),
            (30, 4, 3, 3, 2, 2, 1, 1, 1, 2),
        )[0]
        parts.append(shape.format(text))
        if draw.random() < 0.08:
            parts.append(_aside(draw))
    return "".join(parts)


def labelled_pages(count: int = 400, seed: int = 5) -> list[tuple[list[Block], list[bool]]]:
    """Blocks of ``count`` pages and whether each is main text; the same for the same seed."""
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        around = [[_aside(draw) for _ in range(draw.randint(0, 4))] for _ in range(2)]
        article = draw.choice(BODIES).format(_article(draw)) if draw.random() < 0.97 else ""
        blocks = leaf_blocks(f"<html><body>{''.join(around[0])}{article}{''.join(around[1])}</body></html>")
        labels = [_MARK in b.text for b in blocks]
        out.append(([Block(b.text.replace(_MARK, ""), b.link_chars, b.elements) for b in blocks], labels))
    return out
