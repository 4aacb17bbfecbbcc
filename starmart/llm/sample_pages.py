"""Web pages composed from common layouts, with their main text known: training data for the block labeller.

All texts are made up of random syllables; only the layouts carry meaning.
"""

from __future__ import annotations

import numpy as np

#: How sites mark up the container of an article and of everything around it: tag, then class or id words.
ARTICLE = [
    "article", "article", "article", "main", "article post", "main content", "div content", "div article", "div post", "div entry",
    "div article body", "div story", "div post content", "div entry content", "div text", "section article", "section content", "div main",
    "div page", "div", "td",
]
AROUND = {
    "menu": ["nav", "nav", "nav", "ul menu", "div nav", "div menu", "div navbar", "div navigation", "div breadcrumb", "ol breadcrumbs", "div topnav", "ul nav"],
    "header": ["header", "header", "div header", "div masthead", "div banner", "div logo", "header site header", "div top bar"],
    "footer": ["footer", "footer", "footer", "div footer", "div copyright", "section footer", "div bottom", "footer site footer", "div legal"],
    "sidebar": ["aside", "aside", "div sidebar", "div widget", "aside related", "div related", "section related posts", "div recommended", "div tags"],
    "notice": ["div cookie", "div cookie banner", "div notice", "div alert", "div consent", "div popup", "div newsletter", "aside notice", "div subscribe", "div modal"],
    "advert": ["div ad", "div ad", "div ads", "div advert", "div advertisement", "aside ad", "div sponsored", "div promo", "ins ad", "section ads", "div banner ad"],
    "form": ["form", "form", "form search", "div search", "div form", "form login", "div signup", "form contact"],
    "comments": ["div comments", "section comments", "div comment", "ol comments", "ul comment list", "div disqus", "div replies", "section comment", "div discussion"],
    "share": ["div share", "ul social", "div social", "div sharing", "div follow"],
}
#: Words that such parts often hold besides others.
USUAL = {
    "menu": "home about contact news products blog login",
    "header": "home search menu",
    "footer": "© copyright all rights reserved privacy terms · imprint",
    "sidebar": "related popular recent posts tags archive more",
    "notice": "we use cookies accept subscribe newsletter consent",
    "advert": "ad sponsored buy now sale offer",
    "form": "search email name submit password send",
    "comments": "reply comments says posted ago likes comment",
    "share": "share tweet follow like",
}
SYLLABLES = "an ar be ca de el en er es fa ge ho in is ka la le lo ma mi na ne no on or pa qui ra re ri sa se si ta te ti to un ve vi zo".split()


def _words(rng: np.random.Generator, count: int) -> str:
    syllables = rng.integers(0, len(SYLLABLES), (count, 2)).tolist()
    return " ".join(SYLLABLES[a] + SYLLABLES[b] for a, b in syllables)


def _open(kind: str, rng: np.random.Generator) -> tuple[str, str]:
    """Opening and closing tag of a container such as ``div post content``."""
    tag, *words = kind.split()
    name = rng.choice(["class", "class", "id"])
    return f'<{tag} {name}="{rng.choice(["-", " ", "_"]).join(words)}">' if words else f"<{tag}>", f"</{tag}>"


def _around(rng: np.random.Generator, role: str) -> str:
    """A part of the page that isn't main text."""
    before, after = _open(str(rng.choice(AROUND[role])), rng)
    usual = USUAL[role].split()
    line = lambda n: " ".join([*rng.choice(usual, rng.integers(0, 3)), _words(rng, int(n))])
    if role in ("menu", "share") or role == "sidebar" and rng.random() < 0.5:
        links = "".join(f'<li><a href="/{i}">{line(rng.integers(1, 4))}</a></li>' for i in range(rng.integers(2, 8)))
        body = links if before[1:3] in ("ul", "ol") else f"<ul>{links}</ul>"
    elif role == "comments":
        body = "".join(f"<{t}>{line(rng.integers(3, 40))}.</{t}>" for t in rng.choice(["p", "li", "div"], rng.integers(1, 5)))
    elif role == "form":
        body = f"<label>{line(2)}</label><input name=q><button>{line(1)}</button>"
    else:
        inner = rng.choice(["", "p", "div", "span", "h3"])
        text = line(rng.integers(2, 30)) + rng.choice(["", "."])
        body = f"<{inner}>{text}</{inner}>" if inner else text
    return f"{before}{body}{after}"


def sample_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    main: set[str] = set()

    def told(count: int, end: str = ".") -> str:
        text = _words(rng, count).capitalize() + end
        main.add(text)
        return text

    some = lambda roles, chance: [_around(rng, r) for r in roles if rng.random() < chance]
    body = [f"<h1>{told(int(rng.integers(1, 12)), rng.choice(['', '.']))}</h1>"] if rng.random() < 0.85 else []
    for _ in range(int(rng.choice([1, 2, 3, 5, 8, 12]))):
        kind = rng.choice(["p", "p", "p", "p", "p", "open", "h2", "li", "quote", "div", "pre", "table"])
        size = int(rng.choice([1, 3, 8, 20, 50, 90]))
        if kind == "open":  # unclosed tags are common
            body.append(f"<p><b>{told(size)}<br>")
        elif kind == "li":
            body.append("<ul>" + "".join(f"<li>{told(size)}</li>" for _ in range(3)) + "</ul>")
        elif kind == "quote":
            body.append(f"<blockquote><p>{told(size)}</p></blockquote>")
        elif kind == "table":
            body.append(f"<table><tr><td>{told(2, '')}</td><td>{told(2, '')}</td></tr></table>")
        else:
            body.append(f"<{kind}>{told(size, '' if kind == 'h2' else rng.choice(['.', '.', '!', '']))}</{kind}>")
        if rng.random() < 0.06:
            body.append(_around(rng, str(rng.choice(["advert", "share", "notice", "form", "sidebar"]))))
    before, after = _open(str(rng.choice(ARTICLE)), rng)
    if before == "<td>":
        before, after = "<table><tr><td>", "</td></tr></table>"
    inside_end = some(["share", "comments"], 0.1)
    parts = [
        *some(["notice"], 0.2), *some(["header"], 0.4), *some(["menu"], 0.7), *some(["advert", "form", "sidebar"], 0.3),
        before, *body, *inside_end, after,
        *some(["share", "advert", "sidebar"], 0.25), *some(["comments"], 0.35), *some(["form", "notice"], 0.15), *some(["footer"], 0.8),
    ]
    title = f"<head><title>{_words(rng, 5)}</title></head>" if rng.random() < 0.8 else ""
    wrap = rng.random() < 0.3
    inner = "".join(parts)
    return f"<!DOCTYPE html><html>{title}<body>{'<div id="wrapper">' * wrap}{inner}{'</div>' * wrap}</body></html>", main
