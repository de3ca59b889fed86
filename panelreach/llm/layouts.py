"""Labelled web pages from which the default extraction model learns.

The pages are made up: their layouts combine the usual parts of sites under the names that sites give
them, filled with meaningless words. Each block comes with whether it belongs to the article.
"""

from __future__ import annotations

import random

from panelreach.llm.pages import Block, blocks

#: Starts every word of the parts that aren't the article, so that the parsed blocks can be told apart.
_ASIDE = "\u2060"

_ARTICLES = [
    "<article>", "<article class='post'>", "<main>", "<main><article>", "<div class='content'>", "<div id='content'><div class='entry'>", "<div class='article-body'>",
    "<section class='story'>", "<div id='main'><div class='text'>", "<div class='post-content'>", "<div><div>", "<table><tr><td>", "<div role='main'>",
]
_MENUS = ["<nav>", "<nav class='menu'>", "<div class='nav'>", "<div id='menu'>", "<div class='breadcrumbs'>", "<header><nav>", "<ul class='navigation'>", "<div role='navigation'>"]
_NOTES = [
    "<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>", "<div class='sponsored'>", "<div class='promo'>", "<div class='banner'>", "<div class='cookie-notice'>",
    "<div id='cookies'>", "<div class='notice'>", "<div class='alert'>", "<div class='consent'>", "<aside>", "<aside class='sidebar'>", "<div class='sidebar'>", "<div class='widget'>", "<div class='related'>",
    "<div class='newsletter'>", "<div class='subscribe'>", "<form>", "<form class='search'>", "<div class='share'>", "<div class='social'>", "<div class='popup'>", "<div class='disclaimer'>",
]
_COMMENTS = ["<div id='comments'>", "<section class='comments'>", "<div class='comment'>", "<ol class='comment-list'><li>", "<div class='replies'>", "<div class='discussion'>"]
_FOOTERS = ["<footer>", "<div class='footer'>", "<div id='footer'>", "<footer class='site-footer'>", "<div class='copyright'>", "<div class='legal'>"]
_HEADERS = ["<header>", "<header class='site'>", "<div id='header'>", "<div class='header'>", "<div class='topbar'>", "<div class='masthead'>"]


def _closing(opening: str) -> str:
    return "".join(f"</{tag.split()[0].rstrip('>')}>" for tag in reversed(opening.split("<")[1:]))


def _sentences(rng: random.Random, most: int, aside: bool) -> str:
    words = [("" if not aside else _ASIDE) + "".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(1, most))]
    return "".join(w + (rng.choice([". ", ", ", "! "]) if rng.random() < 0.15 else " ") for w in words).strip() + rng.choice(["", ".", "."])


def _part(rng: random.Random, opening: str, linked: float, most: int) -> str:
    rows = []
    for _ in range(rng.randint(1, 5)):
        text = _sentences(rng, most, True)
        text = f"<a href='/x'>{text}</a>" if rng.random() < linked else text
        tag = rng.choice(["li", "p", "div", "span", "h3", "p"])
        rows.append(f"<{tag}>{text}</{tag}>" if rng.random() < 0.8 else text)
    return opening + "".join(rows) + _closing(opening)


def _page(rng: random.Random) -> str:
    note = lambda: _part(rng, rng.choice(_NOTES), 0.3, rng.choice([6, 40]))
    opening = rng.choice(_ARTICLES)
    body = [f"<h1>{_sentences(rng, 12, False)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        tag = rng.choice(["p"] * 9 + ["h2", "h3", "li", "li", "li", "blockquote", "pre", "td", "figcaption"])
        rows = [f"<{tag}>{_sentences(rng, rng.choice([3, 30, 120]), False)}</{tag}>" for _ in range(1 if tag != "li" else rng.randint(1, 5))]
        body.append("".join(rows) if tag != "li" else f"<ul>{''.join(rows)}</ul>")
        if rng.random() < 0.15:
            body.append(note())
    parts = [_part(rng, rng.choice(_HEADERS), 0.4, 8)] if rng.random() < 0.5 else []
    parts += [_part(rng, rng.choice(_MENUS), 0.95, 3)] if rng.random() < 0.8 else []
    parts += [note() for _ in range(rng.randint(0, 2))] + [opening + "".join(body) + _closing(opening)]
    parts += [_part(rng, rng.choice(_COMMENTS), 0.1, 50)] if rng.random() < 0.4 else []
    parts += [note() for _ in range(rng.randint(0, 2))]
    parts += [_part(rng, rng.choice(_FOOTERS), 0.3, 15)] if rng.random() < 0.8 else []
    return "<html><body>" + "".join(parts) + "</body></html>"


def labelled_pages(count: int = 800, seed: int = 1) -> list[tuple[list[Block], list[bool]]]:
    """Pages as their blocks, and for each block whether it is the article's."""
    rng = random.Random(seed)
    pages = [blocks(_page(rng)) for _ in range(count)]
    return [([b._replace(text=b.text.replace(_ASIDE, "")) for b in page], [_ASIDE not in b.text for b in page]) for page in pages]
