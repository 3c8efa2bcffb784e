"""Labelled pages to learn main-text extraction from: varied page layouts filled with made-up words.

Each layout mixes an article with the parts that surround articles on the web.  What is main text is
known by construction, whatever tags and class names a site uses.
"""

from __future__ import annotations

import random

#: Names that sites give to containers of main text and of each kind of surrounding part.
MAIN_NAMES = "article content post entry story main body text page-content post-body entry-content article-body".split()
PART_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topbar toc pagination pager tabs skip".split(),
    "header": "header masthead site-header logo branding top tagline".split(),
    "footer": "footer site-footer copyright legal colophon bottom imprint".split(),
    "aside": "sidebar aside widget related recommended trending popular teaser more-stories secondary tags author-box".split(),
    "notice": "cookie consent notice alert banner gdpr privacy popup modal overlay message warning disclaimer".split(),
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion adsbygoogle commercial affiliate".split(),
    "form": "form newsletter subscribe signup login search contact-form register survey".split(),
    "comments": "comments comment comment-list reader-comments replies respond discussion disqus reviews feedback reply".split(),
    "share": "share social sharing follow likes buttons toolbar".split(),
}
TAGS = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"], "comments": ["section", "div", "ol"], "form": ["form", "div"]}


def _words(r: random.Random, least: int, most: int) -> str:
    text = " ".join("".join(r.choice("aeiounrtlsdmkp") for _ in range(r.randint(2, 9))) for _ in range(r.randint(least, most)))
    return text.capitalize() + r.choice([".", ".", "", "!", "?"])


def _part(r: random.Random, kind: str, out: list[tuple[str, int | None]]) -> None:
    """A surrounding part: pieces of markup with label None, and pieces of text with label 0."""
    tag = r.choice(TAGS.get(kind, ["div", "section", "p"]))
    named = r.random() < (0.5 if tag not in ("div", "section", "p", "ul", "ol") else 1.0)
    name = f' {r.choice(["class", "id"])}="{r.choice(PART_NAMES[kind])}{r.choice(["", "", " box", " clearfix"])}"' if named else ""
    out.append((f"<{tag}{name}>", None))
    prose = kind in ("comments", "notice", "ad", "aside", "footer")
    for _ in range(r.randint(1, 6)):
        if prose and r.random() < 0.7:
            inner = r.choice(["p", "p", "div", "li", "h3", "blockquote"] if tag != "p" else ["span"])
            out += [(f"<{inner}>", None), (_words(r, 2, 45), 0), (f"</{inner}>", None)]
        elif kind == "form" and r.random() < 0.7:
            out += [("<label>", None), (_words(r, 1, 6), 0), ('</label><input name="q"><button>', None), (_words(r, 1, 2), 0), ("</button>", None)]
        else:
            inner = r.choice(["li", "li", "div"]) if tag != "p" else "span"
            out += [(f'<{inner}><a href="/x">', None), (_words(r, 1, 5), 0), (f"</a></{inner}>", None)]
    out.append((f"</{tag}>", None))


def _article(r: random.Random, out: list[tuple[str, int | None]]) -> None:
    tag = r.choice(["article", "article", "main", "div", "section", "div"])
    name = f' {r.choice(["class", "id"])}="{r.choice(MAIN_NAMES)}"' if tag in ("div", "section") or r.random() < 0.3 else ""
    out.append((f"<{tag}{name}>", None))
    if r.random() < 0.8:
        inside = r.random() < 0.2
        out += [("<header>" * inside + "<h1>", None), (_words(r, 2, 12), 1), ("</h1>" + "</header>" * inside, None)]
    for _ in range(r.randint(1, 14)):
        kind = r.random()
        if kind < 0.08:
            _part(r, r.choice(["ad", "share", "aside", "form", "notice", "nav"]), out)
        else:
            inner = r.choice(["p", "p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div"])
            out += [(f"<{inner}>", None), (_words(r, 1, 12 if inner[0] == "h" else 70), 1)]
            if r.random() < 0.15:
                out += [(' <a href="/y">', None), (_words(r, 1, 4), 1), ("</a>", None)]
            out.append((f"</{inner}>", None))
    if r.random() < 0.25:
        _part(r, "comments", out)
    out.append((f"</{tag}>", None))


def labelled_page(seed: int) -> list[tuple[str, int | None]]:
    """One page as pieces in order: markup with label None, main text with 1 and other text with 0."""
    r, out = random.Random(seed), [("<html><head><title>x</title></head><body>", None)]
    wrapped = r.random() < 0.4
    out.append(('<div class="wrapper">' * wrapped, None))
    for kind in ("notice", "header", "nav", "ad", "form", "aside"):
        if r.random() < 0.5:
            _part(r, kind, out)
    _article(r, out)
    for kind in ("share", "comments", "aside", "ad", "form", "notice", "nav", "footer"):
        if r.random() < 0.5:
            _part(r, kind, out)
    out.append(("</div>" * wrapped + "</body></html>", None))
    return out
