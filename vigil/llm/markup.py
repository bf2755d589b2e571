"""Find the tags of an HTML text in one forward pass, however broken it is."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: Attributes up to the end of the tag. Only a quote after an equals sign starts a quoted value.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>""")
#: Elements whose content is text, whatever it looks like. Without an end tag, the last two hold nothing.
RAW = ("script", "style", "title", "textarea")
LEADING_ZEROS = re.compile(r"&#0+(?=\d)")
NO_CHARACTER = re.compile(r"&#\d{8,};?")


class Tag(NamedTuple):
    """A tag or comment; a comment or declaration has no name."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


def tags(html: str) -> Iterator[Tag]:
    """All tags in order; what lies between them is text.

    A ``<`` that starts no tag is text. A quoted value that never ends is read
    as if it had no quotes.
    """
    at, angle, quotes = 0, -1, True
    endless: set[str] = set()
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = len(html) if end < 0 else end + 3
            yield Tag(start, at, False, "", "")
            continue
        if angle < start:
            angle = html.find(">", start)
            if angle < 0:
                return
        named = NAME.match(html, start)
        if named:
            slash, name = named.groups()
            name, after = name.lower(), named.end()
            if after == angle:
                at, attributes = angle + 1, ""
            else:
                whole = ATTRIBUTES.match(html, after) if quotes else None
                quotes = whole is not None
                at = whole.end() if whole else angle + 1
                attributes = html[after:at - 1]
            yield Tag(start, at, slash != "", name, attributes)
            if name in RAW and not slash and name not in endless:
                end = re.compile(f"</{name}", re.I).search(html, at)
                if end:
                    at = end.start()
                elif name in RAW[:2]:
                    at = len(html)
                    yield Tag(at, at, True, name, "")
                else:
                    endless.add(name)
        elif html[start + 1:start + 2] in ("!", "?", "/"):
            at = angle + 1
            yield Tag(start, at, False, "", "")
        else:
            at = start + 1


def plain(text: str) -> str:
    """``text`` with character references decoded and each run of white space as one space, trimmed."""
    if "&" in text:
        text = unescape(NO_CHARACTER.sub("�", LEADING_ZEROS.sub("&#", text)))
    return " ".join(text.split())
