"""Labelled pages for training the block labeller, composed from common page layouts.

The pages are made up: their words are numbers in letters, and only the layout
(element names, class names, lengths, links) says what is article text.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

#: Containers that hold the article.
MAIN = (
    "article", "main", "div role=main", "div class=content", "div id=content", "div class=post", "div class=entry-content",
    "div class=article-body", "section class=story", "div itemprop=articleBody", "article class=post", "main id=content",
)
#: Containers of everything else, wherever they stand.
OTHER = (
    "nav", "header", "footer", "aside", "form", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
    "div class=sponsored", "div class=sponsor", "div class=promo", "div class=banner", "div class=sidebar", "div id=sidebar",
    "div class=widget", "div class=menu", "ul class=menu", "div class=navbar", "div class=nav", "div class=navigation",
    "div class=breadcrumbs", "div class=breadcrumb", "div class=cookie-notice", "div class=cookie-banner", "div class=cookies",
    "div class=consent", "div class=notice", "div class=alert", "div class=disclaimer", "div class=popup", "div class=modal",
    "div class=newsletter", "div class=subscribe", "div class=signup", "div class=comments", "section id=comments",
    "section class=comments", "div class=comment", "li class=comment", "ol class=comments", "div class=replies",
    "div class=related", "div class=recommended", "div class=share", "div class=social", "div class=login", "div class=search",
    "div class=pagination", "div class=pager", "div class=copyright", "div class=toolbar", "div id=footer", "div id=header",
    "div class=header", "div class=footer", "button", "dialog", "menu",
)


def _words(random: Random, most: int) -> str:
    size = random.randint(1, most)
    words = ["".join(chr(97 + int(d)) for d in str(random.randrange(10**6))) for _ in range(size)]
    return " ".join(words) + random.choice(("", ".", "."))


def _wrap(container: str, inner: str) -> str:
    return f"<{container}>{inner}</{container.split()[0]}>"


def labelled_pages(count: int = 400, seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """Pages as HTML, each with the set of its article blocks' texts."""
    random = Random(seed)
    for number in range(count):
        kept: set[str] = set()

        def other(place: int) -> str:
            text = _words(random, 40)
            body = random.choice((f"<p>{text}</p>", text, f"<ul><li><a href=x>{text}</a></li></ul>", f"<div>{text}</div>", f"<h2>{text}</h2>"))
            return _wrap(OTHER[(number + place * 7) % len(OTHER)], body)

        def own() -> str:
            text = _words(random, random.choice((3, 20, 80)))
            kept.add(text)
            tag = random.choice(("p", "p", "p", "h1", "h2", "li", "blockquote", "div"))
            return _wrap(tag, text)

        body = [own() for _ in range(random.randint(1, 8))]
        for place in range(random.randint(0, 2)):
            body.insert(random.randint(0, len(body)), other(place))
        page = [other(3), other(4), _wrap(MAIN[number % len(MAIN)], "".join(body)), other(5), other(6)]
        yield _wrap("html", _wrap("body", "".join(page))), kept
