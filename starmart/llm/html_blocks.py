"""The leaf blocks of a web page: their text and the path of tags above them."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

#: A comment, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*|[^>]*)>""", re.S
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "select", "object"}
#: Elements that don't break a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that the next one of their kind ends, up to the container named.
SELF_CLOSING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}

#: Elements nested deeper than this count as part of the one around them.
MAX_DEPTH = 100

_CLOSERS = {name: re.compile(f"</{name}", re.I) for name in SKIPPED}


@lru_cache(maxsize=10_000)
def labels(name: str, attributes: str) -> tuple[str, ...]:
    """An element's tag name and the words of its class, id and role."""
    words = [w for m in ATTRIBUTE.finditer(attributes) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())]
    return (f"<{name}>", *words)


def blocks(page: str) -> list[tuple[tuple[tuple[str, ...], ...], str, float]]:
    """(tag path, text, share of the text inside links) of each non-empty block, in page order.

    Character references are decoded and white space becomes single spaces.
    Unclosed and wrongly nested tags are tolerated. No text is lost to deep
    nesting, and time grows with the length of the page.
    """
    found, stack = [], []  # the stack has (tag name, labels)
    deeper: Counter[str] = Counter()  # open elements beyond the depth, by name
    last = page.rfind(">") + 1  # what opens after it isn't markup
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((tuple(own for name, own in stack if name not in INLINE), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while match := MARKUP.search(page, at, last):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += in_link and match.start() - at
        at = match.end()
        if match[2] is None:
            if match[0].startswith("<!--") and not match[0].endswith(("-->", "--!>")):
                at = len(page)  # a comment without an end
            continue
        name, closing = match[2].lower(), match[1] == "/"
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            flush()
        if closing and deeper[name]:
            deeper[name] -= 1
        elif closing:
            if any(open_name == name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in SKIPPED:
            end = _CLOSERS[name].search(page, at)
            at = end.start() if end else len(page)
            parts.append(" ")
        elif name not in VOID and not match[3].endswith("/"):
            _close_before(name, stack)
            if len(stack) < MAX_DEPTH:
                stack.append((name, labels(name, match[3])))
            else:
                deeper[name] += 1
        in_link = any(open_name == "a" for open_name, _ in stack) if name == "a" or name not in INLINE else in_link
    parts.append(page[at:])
    flush()
    return found


def _close_before(name: str, stack: list) -> None:
    """End the elements that a new ``name`` ends without a closing tag: a paragraph, or its own kind."""
    names = [open_name for open_name, _ in stack]
    if name not in INLINE and "p" in names:
        del stack[names.index("p") :]
    elif name in SELF_CLOSING:
        for i in range(len(names) - 1, -1, -1):
            if names[i] in SELF_CLOSING[name]:
                break
            if names[i] == name:
                del stack[i:]
                break
