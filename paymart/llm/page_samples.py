"""Made-up web pages with known main text, to train the page model on.

Pages follow common habits of web sites: an article in an ``article``, ``main`` or ``div``,
with menus, headers, sidebars, notices, adverts, forms, comments and footers around and
within it, named well, badly or not at all. Words are random letters, so a model learns
from structure and names only.
"""

from __future__ import annotations

import random

# What surrounds an article: possible tags, and words of their class or id.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs topbar toc"),
    "header": ("header div", "header masthead banner top logo branding"),
    "footer": ("footer div", "footer bottom copyright legal colophon"),
    "sidebar": ("aside div section", "sidebar side widget related recommended popular trending rail more"),
    "notice": ("div section aside", "cookie consent notice alert gdpr popup modal overlay newsletter subscribe"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsor sponsored promo adsbygoogle banner"),
    "form": ("form div", "form search login signup contact subscribe"),
    "comments": ("section div", "comments comment disqus replies responses discussion thread"),
    "share": ("div ul", "share social sharing follow tags meta"),
}
MAIN = ("article main div section div", "article content main post entry story body text page")
NOISE = "col row container wrapper inner box left right block item grid clearfix module hidden"


class PageMaker:
    """Random pages; ``page`` returns the markup and the lines of the main text."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        found = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(1, 9))) for _ in range(pick.randint(low, high))]
        return "".join(w + (pick.choice([". ", ", ", "! "]) if pick.random() < 0.12 else " ") for w in found).strip()

    def element(self, kind: tuple[str, str], body: str, named: float = 0.7) -> str:
        tags, words = (x.split() for x in kind)
        names = [self.random.choice(words)] if self.random.random() < named else []
        names += [self.random.choice(NOISE.split())] if self.random.random() < 0.3 else []
        key = self.random.choice(["class", "class", "id"])
        tag = self.random.choice(tags)
        return f"<{tag}{f' {key}="{"-".join(names)}"' if names else ''}>{body}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.random.randint(low, high))]
        return f"<ul>{''.join(items)}</ul>"

    def part(self, name: str) -> str:
        pick = self.random
        if name in ("menu", "share"):
            body = self.links(2, 10)
        elif name == "comments":
            body = "".join(f'<div class="{pick.choice(["comment", "reply", "item"])}"><p>{self.words(4, 60)}</p></div>' for _ in range(pick.randint(1, 6)))
        elif name == "form":
            body = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif name == "sidebar":
            body = f"<h3>{self.words(1, 4)}</h3>" + (self.links(2, 8) if pick.random() < 0.6 else f"<p>{self.words(5, 40)}</p>")
        elif name == "header" and pick.random() < 0.5:
            body = f'<{(tag := pick.choice(["h1", "h1", "h2", "p"]))}>{self.words(1, 5)}</{tag}>' + (self.links(2, 8) if pick.random() < 0.3 else "")
        else:
            body = pick.choice([self.words(2, 30), f"<p>{self.words(2, 40)}</p>", f"&copy; {self.words(2, 12)}"])
        # A part without a telling tag has at least a telling name.
        return self.element(PARTS[name], body, 0.6 if PARTS[name][0].split()[0] not in ("div", "section") else 1.0)

    def article(self, enclosed: bool) -> tuple[str, list[str]]:
        """An article's markup and lines. One with an element of its own may have its headline in a header."""
        pick, out, lines = self.random, [], []
        for i in range(pick.choice([1, 2, pick.randint(1, 14)])):
            text = self.words(1, 12) if pick.random() < 0.25 else self.words(8, 120)
            tag = "h1" if not i and pick.random() < 0.7 else pick.choice(["p"] * 8 + ["h2", "li", "blockquote", "div"])
            block = f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"
            if tag == "h1" and enclosed and pick.random() < 0.4:
                block = self.element(("header header header div", "header headline heading title entry post"), block, 0.4)
            out.append(block)
            lines.append(text)
            if pick.random() < 0.06:
                out.append(self.part(pick.choice(["advert", "share", "form", "sidebar"])))
        return "".join(out), lines

    def page(self) -> tuple[str, list[str]]:
        pick = self.random
        # Some pages have no element around their text.
        enclosed = pick.random() < 0.85
        body, lines = self.article(enclosed)
        main = self.element(MAIN, body, 0.8) if enclosed else body
        if pick.random() < 0.3:
            main = self.element(("div section main", "container wrapper layout"), main, 0.5)
        share = pick.choice([0, 0.4, 0.7])
        chosen = [p for p in PARTS if pick.random() < share]
        before = [self.part(p) for p in ("header", "menu", "notice", "advert", "form") if p in chosen]
        after = [self.part(p) for p in ("share", "comments", "sidebar", "advert", "notice", "footer") if p in chosen]
        pick.shuffle(before)
        return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>", lines
