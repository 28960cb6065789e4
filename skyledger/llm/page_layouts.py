"""Labelled training pages for the main-text classifier.

No stored page says which of its elements are main text, so the classifier learns from pages
written here: common page parts with common names, in varying order and nesting, filled with
invented words. ``data-main`` tells main text (1) from everything else (0).
"""

from __future__ import annotations

import random
import re
import zlib

PARTS = {
    "header": ("header", "header", "site-header", "masthead", "top-bar", "branding"),
    "menu": ("nav", "nav", "menu", "navigation", "navbar", "breadcrumbs", "pagination"),
    "sidebar": ("aside", "sidebar", "widget", "related-posts", "recommended", "side-column", "tags"),
    "notice": ("", "cookie-notice", "alert", "consent-banner", "notice", "popup", "modal", "message"),
    "advert": ("", "ad", "ads", "advert", "sponsored", "promo", "banner", "advertisement"),
    "form": ("form", "newsletter", "search", "login-form", "subscribe", "contact-form", "signup"),
    "share": ("", "share", "social-links", "toolbar", "share-buttons"),
    "comments": ("", "comments", "comment-list", "discussion", "replies", "disqus", "reader-comments"),
    "footer": ("footer", "footer", "site-footer", "copyright", "legal", "bottom"),
}
MAIN = ("content", "post", "entry-content", "article-body", "story", "main", "text", "post-body", "page-content")


def _words(rng: random.Random, n: int, stop: str = "") -> str:
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + stop


def _prose(rng: random.Random, longest: int = 12) -> str:
    return " ".join(_words(rng, rng.randint(1, 18), ".") for _ in range(rng.randint(1, longest)))


def _links(rng: random.Random) -> str:
    tag = rng.choice(("li", "li", "div", "span", ""))
    links = [f'<a href="/{k}">{_words(rng, rng.randint(1, 4))}</a>' for k in range(rng.randint(1, 9))]
    items = "".join(f"<{tag}>{x}</{tag}>" if tag else x + " " for x in links)
    return f"<ul>{items}</ul>" if tag == "li" else items


def _part(rng: random.Random, kind: str) -> str:
    own, *names = PARTS[kind]
    short = lambda: _words(rng, rng.randint(2, 14), rng.choice((".", "")))
    inside = {
        "header": lambda: f"<div>{short()}</div>" + (_links(rng) if rng.random() < 0.5 else ""),
        "menu": lambda: _links(rng),
        "sidebar": lambda: f"<h3>{_words(rng, 2)}</h3>" + rng.choice((_links(rng), f"<p>{_prose(rng, 3)}</p>")),
        "notice": lambda: f"<p>{_prose(rng, 2)}</p><button>{_words(rng, 1)}</button>",
        "advert": lambda: rng.choice((_prose(rng, 4), f"<p>{_prose(rng, 3)}</p>", f'<a href="/x">{short()}</a>')),
        "form": lambda: f"<label>{_words(rng, 2)}</label><input name=q><p>{short()}</p><button>{_words(rng, 1)}</button>",
        "share": lambda: _links(rng),
        "comments": lambda: f"<h3>{_words(rng, 1)}</h3>" + "".join(
            f'<div class="comment"><b>{_words(rng, 2)}</b><p>{_prose(rng, 5)}</p></div>' for _ in range(rng.randint(1, 5))
        ),
        "footer": lambda: f"&copy; {short()}" + (_links(rng) if rng.random() < 0.4 else ""),
    }[kind]()
    if own and rng.random() < 0.5:
        return f'<{own} data-main="0">{inside}</{own}>'
    tag, key = rng.choice(("div", "div", "section")), rng.choice(("class", "id"))
    return f'<{tag} {key}="{rng.choice(names)}" data-main="0">{inside}</{tag}>'


def _main_text(rng: random.Random) -> str:
    title = f"<h1>{_words(rng, rng.randint(2, 12))}</h1>"
    body = [f"<header>{title}</header>" if rng.random() < 0.15 else title] if rng.random() < 0.85 else []
    for _ in range(rng.choice((0, 1, 1, 2, 4, 8, 16))):
        quote = rng.random()
        text = _prose(rng)
        body.append(
            f"<ul><li>{text}</li><li>{_words(rng, 4)}</li></ul>" if quote < 0.07 else f"<blockquote><p>{text}</p></blockquote>" if quote < 0.12
            else f"<h2>{_words(rng, 3)}</h2>" if quote < 0.2 else f"<table><tr><td>{_words(rng, 2)}</td><td>{text}</td></tr></table>" if quote < 0.23
            else f"<div>{text}</div>" if quote < 0.3 else f"<p>{text}</p>"
        )
        if rng.random() < 0.06:
            body.append(_part(rng, rng.choice(("advert", "share", "sidebar", "form", "notice"))))
    if not body:
        body = [f"<p>{_prose(rng)}</p>"]
    inside = "".join(body)
    form = rng.random()
    if form < 0.45:
        return f'<article data-main="1">{inside}</article>'
    if form < 0.6:
        return f'<main data-main="1">{inside}</main>'
    return f'<div {rng.choice(("class", "id"))}="{rng.choice(MAIN)}" data-main="1">{inside}</div>'


def without_names(page: str) -> str:
    """``page`` as generated pages often are: all parts are plain divisions whose names mean nothing."""
    page = re.sub(r"<(/?)(?:article|main|section|nav|aside|header|footer|form)\b", r"<\1div", page)
    return re.sub(r'\b(class|id)="([^"]*)"', lambda m: f'{m[1]}="z{zlib.crc32(m[2].encode()):x}"', page)


def training_pages(pages: int, seed: int) -> list[str]:
    """``pages`` invented pages with ``data-main`` labels; the same for the same ``seed``."""
    rng, made = random.Random(seed), []
    for _ in range(pages):
        before = [_part(rng, k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.5]
        after = [_part(rng, k) for k in ("share", "comments", "advert", "sidebar", "form", "notice", "footer") if rng.random() < 0.45]
        body = "".join([*before, _main_text(rng), *after])
        if rng.random() < 0.4:
            body = f'<div {rng.choice(("class", "id"))}="{rng.choice(("page", "wrapper", "container", "site", "layout"))}">{body}</div>'
        made.append(f"<html><head><title>{_words(rng, 4)}</title></head><body data-main=\"0\">{body}</body></html>")
    return made
