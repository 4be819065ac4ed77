"""Text blocks of a web page, and the containers that they stand in.

Markup may be broken: tags that are never closed, closed twice or cut off are read much as a browser does.
"""

from __future__ import annotations

import functools
import html as references
import re
import zlib
from collections import Counter
from typing import NamedTuple

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+[^<>]*)>?""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text of the page.
RAW = ("script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "object", "select", "button", "canvas", "video", "audio")
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in RAW}
#: Blocks that only hold text; a new one closes an open one of the same kind, and any block closes a paragraph.
LEAVES = {"p", "li", "dt", "dd", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "caption", "figcaption", "summary", "blockquote", "pre", "hr", "address"}
CONTAINERS = {"html", "head", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "fieldset", "dialog", "menu", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "figure", "details"}
#: Elements beside the main text. An article may still stand inside those of the first kind, if they were never closed or span the page.
AROUND, BESIDE = {"nav", "header", "form", "menu", "head"}, {"footer", "aside", "dialog"}
#: Words in the class, id or role of an element beside the main text.
NAMES = frozenset("""ad ads advert adverts advertisement alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion recommended related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
IN_BODY, IN_MAIN, IN_ARTICLE = 1, 2, 3


class Block(NamedTuple):
    """A run of text with the container it stands in; ``linked`` counts its characters inside links."""

    container: int
    text: str
    linked: int


@functools.lru_cache(1 << 14)
def _element(tag: str, attributes: str) -> tuple[int, bool]:
    """A number for a kind of element, and whether its names say that it stands beside the main text."""
    names, hidden = [], False
    for kind, value, flag in _ATTRIBUTE.findall(attributes):
        hidden |= bool(flag)
        names += [w.lower() for w in _WORD.findall(value)] if kind else []
    return zlib.crc32(" ".join([tag, *names]).encode()), hidden or not NAMES.isdisjoint(names)


def page_blocks(html: str) -> tuple[list[Block], Counter]:
    """Blocks of the main text, in order, and how often each container of the page occurs.

    If the page has an article, its text is taken, or else that of its main element, or else all
    text that is not marked as standing beside it. An article inside an article is a comment or a hint at another one.
    """
    blocks: dict[int, list[Block]] = {IN_BODY: [], IN_MAIN: [], IN_ARTICLE: []}
    containers: Counter = Counter()
    # Of each open element: tag, container, level, and 0 (main text), 1 (an article may follow) or 2 (left out).
    stack = [("", 0, IN_BODY, 0)]
    opened: Counter = Counter()
    missing: set[str] = set()
    pieces: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks[stack[-1][2]].append(Block(stack[-1][1], text, linked))
            pieces, linked = [], 0

    def pop() -> None:
        opened[stack.pop()[0]] -= 1

    while True:
        found = _TAG.search(html, at)
        end = found.start() if found else len(html)
        if end > at and not stack[-1][3]:
            pieces.append(references.unescape(html[at:end]))
            linked += in_link * len(pieces[-1].strip())
        if not found:
            close()
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in RAW:
            if not found[1] and tag not in missing:
                over = _RAW_END[tag].search(html, at)
                if over:
                    at = over.end()
                else:
                    missing.add(tag)
                    at = len(html) if tag in ("script", "style") else at
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            pieces.append(" ")
        elif tag in LEAVES or tag in CONTAINERS:
            close()
            if found[1]:
                if opened[tag]:
                    while stack[-1][0] != tag:
                        pop()
                    pop()
                continue
            while stack[-1][0] == "p" or tag in LEAVES and stack[-1][0] == tag:
                pop()
            _, container, level, left_out = stack[-1]
            if tag in CONTAINERS:
                kind, beside = _element(tag, found[3])
                container = container * 0x9E3779B1 + kind & 0x7FFFFFFFFFFFFFFF
                if tag in ("article", "main"):
                    left_out = 2 if level == IN_ARTICLE or left_out == 2 else 0
                    level = IN_ARTICLE if tag == "article" else max(level, IN_MAIN)
                elif tag in BESIDE or beside and tag not in ("html", "body"):
                    left_out = 2
                elif tag in AROUND and not (tag == "header" and level == IN_ARTICLE):
                    left_out = max(left_out, 1)
                if not left_out:
                    containers[container] += 1
            elif not left_out and found[3] and _element(tag, found[3])[1]:
                left_out = 2
            if tag != "hr":
                stack.append((tag, container, level, left_out))
                opened[tag] += 1
    level = next((n for n in (IN_ARTICLE, IN_MAIN, IN_BODY) if blocks[n]), IN_BODY)
    kept = blocks[level]
    return [b for b in kept if 2 * b.linked <= len(b.text)] if level == IN_BODY else kept, containers
