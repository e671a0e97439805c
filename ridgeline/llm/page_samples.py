"""Labelled pages to train the main-text extractor on.

The pages are made up: each puts an article among menus, notices, adverts,
forms and comments, with the tags and class names that sites commonly use.
"""

from __future__ import annotations

import random

#: tag, class or id of page parts that are not the article's text
BOILERPLATE = [
    ("nav", ""), ("nav", "menu"), ("div", "navbar"), ("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""), ("ul", "menu"), ("div", "breadcrumbs"), ("header", ""), ("header", "site-header"),
    ("div", "header"), ("div", "masthead"), ("div", "banner"), ("footer", ""), ("footer", "footer"), ("div", "footer"), ("div", "copyright"),
    ("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("div", "recommended"), ("section", "related"),
    ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("div", "sponsored"), ("div", "promo"), ("aside", "ad"),
    ("div", "cookie-notice"), ("div", "cookie"), ("div", "consent"), ("div", "notice"), ("div", "popup"), ("div", "modal"), ("form", ""),
    ("form", "search"), ("form", "newsletter"), ("div", "newsletter"), ("div", "subscribe"), ("div", "login"), ("div", "comments"),
    ("section", "comments"), ("ol", "comment-list"), ("div", "comment"), ("div", "disqus"), ("div", "share"), ("div", "social"),
    ("ul", "pagination"), ("div", "tags"), ("dialog", ""), ("section", "reader-comments"), ("div", "skip-link"),
]
#: tag, class or id of the element that holds the article
HOLDERS = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article"), ("div", "post"),
           ("div", "entry-content"), ("section", "article-body"), ("div", "story"), ("div", "main"), ("div", "text")]


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def _open(tag: str, name: str, rng: random.Random) -> str:
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">' if name else f"<{tag}>"


def _boilerplate(rng: random.Random) -> str:
    tag, name = rng.choice(BOILERPLATE)
    kind = rng.random()
    if kind < 0.4:
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 3))}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
    elif kind < 0.55:
        tag_in = rng.choice(["div", "div", "section", "li"])
        opened = f'<article class="{rng.choice(["comment", "reply", "review", "teaser"])}">' if rng.random() < 0.3 else f"<{tag_in}>"
        tag_in = "article" if opened.startswith("<article") else tag_in
        inner = (f"<{(h := rng.choice(['h1', 'h2', 'h3', 'h4']))}>{_words(rng, rng.randint(1, 6))}</{h}>"
                 + "".join(f"{opened}<p>{_words(rng, rng.randint(3, 60))}</p></{tag_in}>" for _ in range(rng.randint(0, 3))))
    elif kind < 0.75:
        inner = "".join(f"<p>{_words(rng, rng.randint(3, 60))}</p>" for _ in range(rng.randint(1, 4)))
    else:
        inner = _words(rng, rng.randint(2, 40))
    return f"{_open(tag, name, rng)}{inner}</{tag}>"


def labelled_page(seed: int) -> str:
    """A page whose article elements carry the attribute ``data-content``."""
    rng = random.Random(seed)
    tag, name = rng.choice(HOLDERS)
    parts = [f"<h1 data-content>{_words(rng, rng.randint(2, 9))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p data-content>{_words(rng, rng.choice([1, 2, 4, 8, 20, 60, 120]))}</p>")
        elif kind < 0.8:
            parts.append(f"<h2 data-content>{_words(rng, 4)}</h2>")
        elif kind < 0.85:
            parts.append(f"<ul data-content><li data-content>{_words(rng, 8)}</li><li data-content>{_words(rng, 9)}</li></ul>")
        elif kind < 0.9:
            parts.append(f"<{(t := rng.choice(['blockquote', 'pre', 'figure', 'table']))} data-content>{_words(rng, 20)}</{t}>")
        else:
            parts.append(_boilerplate(rng))
    article = f"{_open(tag, name, rng)[:-1]} data-content>" + "".join(parts) + f"</{tag}>"
    around = [_boilerplate(rng) for _ in range(rng.randint(2, 7))]
    around.insert(rng.randint(1, len(around)), article)
    body = "".join(around)
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["page", "wrapper", "container", "layout"])}" data-content>{body}</div>'
    return f"<html data-content><head><title>{_words(rng, 5)}</title></head><body data-content>{body}</body></html>"
