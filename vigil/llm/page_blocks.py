"""Cut an HTML page into blocks of text with the traits that tell content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import inf

from vigil.llm.markup import Tag, plain, tags

TRAITS = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""", re.I)
#: Elements whose content is never shown as text.
SILENT = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "select", "canvas"}
#: Their tags say nothing about what follows, and are often missing or misplaced.
TRANSPARENT = {"html", "head", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A new one of these ends an open one of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "a": {"a"}}
HOLDERS = {"div", "section", "article", "main", "ul", "ol", "dl", "table", "td", "th", "blockquote", "aside",
           "nav", "header", "footer", "form", "li", "dd"}
FURNITURE = {"nav", "aside", "footer", "header", "dialog", "menu", "button"}

#: Words that mark page furniture wherever they stand in a class, id or role: "user-comments", "cookieMessage".
#: No page has its content inside elements of this first kind.
NEVER_CONTENT = set("ad ads adv advert advertisement adverts comment comments consent cookie cookies disqus gdpr "
                    "newsletter sponsor sponsored".split())
MARKS = set("banner breadcrumb breadcrumbs footer masthead menu modal nav navbar navigation notice notices pager "
            "pagination popup promo related share sharing sidebar subscribe toolbar".split())
#: These mark furniture only as a whole name; "text-widget" or "section-header" may be content.
WHOLE_MARKS = set("complementary contentinfo header login page-header respond search search-form side-bar site-header "
                  "social social-links top-bar widget widget-area".split())
#: Names with these words describe a state: "has-sidebar", "no-comments", "comments-closed".
STATES = set("closed disabled enabled has hide is no not open show with without".split())
#: Less than this share of a page's plain text beside a marked element makes the element a wrapper of the content.
BESIDE = 0.005
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(slots=True, eq=False)
class Element:
    """An element and what it inherits from those around it."""

    parent: Element | None          # the nearest block element around it
    tag: str = ""
    depth: int = 0                  # how many block elements there are around it
    silent: bool = False
    link: bool = False
    heading: bool = False
    never: bool = False             # inside furniture that no content stands in
    heart: Element | None = None    # the nearest article or main element, itself included
    mark: Element | None = None     # the nearest element marked as furniture, itself included
    outer: Element | None = None    # the next mark around that
    holder: int = 0                 # position of the nearest open holder


@dataclass(slots=True)
class Block:
    """A run of text without block-level markup inside, and where it stood."""

    text: str
    linked: int             # characters inside links
    parent: Element         # the block element around it
    in_article: bool
    heading: bool
    in_frame: bool = False  # inside a menu, sidebar, advert, form, comment, ...


def marked(attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether class, id or role mark an element as furniture, as furniture without content, and whether it is hidden.

    The header of an article belongs to the article.
    """
    mark = never = hidden = False
    for name, value in TRAITS.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "style" and "display:none" in value.lower().replace(" ", ""):
            hidden = True
        elif name != "style":
            for one in value.replace("_", "-").split():
                words = set(CAMEL.sub("-", one).lower().split("-"))
                if not words & STATES:
                    never = never or bool(words & NEVER_CONTENT)
                    mark = mark or bool(words & MARKS) or one.lower() in WHOLE_MARKS and not (
                        in_article and one.lower() == "header")
    return mark or never, never, hidden


class Page:
    """The open elements while a page is read, and the blocks found so far."""

    def __init__(self) -> None:
        self.open = [Element(None)]
        self.places: dict[str, list[int]] = defaultdict(list)   # positions of the open elements by tag
        self.found: list[Block] = []
        self.marks: list[Element | None] = []                   # the nearest mark around each block
        self.held: Counter[Element] = Counter()                 # characters of text by article or main element

    def end(self, position: int) -> None:
        """End the open element at ``position`` and all inside it."""
        while len(self.open) > position:
            self.places[self.open.pop().tag].pop()

    def start(self, tag: str, attributes: str, silent: bool) -> None:
        top, position = self.open[-1], len(self.open)
        mark, never, hidden = marked(attributes, top.heart is not None) if attributes else (False, False, False)
        heart = tag in ("article", "main")
        if heart:
            mark = never
        elif tag == "form" or tag in FURNITURE and not (tag == "header" and top.heart):
            mark = True
        parent = top.parent if top.tag in INLINE else top
        made = Element(parent, tag, parent.depth + 1, top.silent or hidden or silent, top.link or tag == "a",
                       top.heading or tag in HEADINGS, top.never or never, top.heart, top.mark, top.outer,
                       position if tag in HOLDERS else top.holder)
        if mark:
            made.mark, made.outer = made, top.mark
        if heart and not made.never:
            made.heart = made
        self.open.append(made)
        self.places[tag].append(position)

    def add(self, text: str, linked: int) -> None:
        top = self.open[-1]
        inside = top.heart is not None and not top.never
        if inside:
            self.held[top.heart] += len(text)
        self.found.append(Block(text, linked, top.parent if top.tag in INLINE else top, inside, top.heading))
        self.marks.append(top.mark)

    def core(self) -> Element | None:
        """The nearest mark around the page's content, if any.

        The content is the ``main`` element, else the ``article`` with the
        most text. On a page without both, it is the text with the fewest marks
        around it; furniture tags and comments never hold it.
        """
        if self.held:
            return max(self.held, key=lambda heart: (heart.tag == "main", self.held[heart])).mark
        around: dict[Element | None, float] = {None: 0}
        sizes: Counter[float] = Counter()
        longest: dict[float, tuple[int, Element | None]] = {}
        for block, mark in zip(self.found, self.marks):
            chain = []
            while mark not in around:
                chain.append(mark)
                mark = mark.outer
            for inner in reversed(chain):
                around[inner] = around[mark] + (inf if inner.never or inner.tag in FURNITURE else 1)
                mark = inner
            if 2 * block.linked < len(block.text) and around[mark] < inf:
                sizes[around[mark]] += len(block.text)
                if len(block.text) > longest.get(around[mark], (0, None))[0]:
                    longest[around[mark]] = len(block.text), mark
        level = min((n for n, size in sizes.items() if size >= BESIDE * sizes.total()), default=None)
        return None if level is None else longest[level][1]

    def furnish(self) -> list[Block]:
        """The blocks, with ``in_frame`` set; marks around the page's content say nothing."""
        spared, mark = {None}, self.core() if any(self.marks) else None
        while mark:
            spared.add(mark)
            mark = mark.outer
        for block, mark in zip(self.found, self.marks):
            block.in_frame = mark not in spared
        return self.found


def blocks(html: str, found: Iterable[Tag] | None = None) -> list[Block]:
    """All visible blocks of a page in order; broken markup never fails.

    Character references are decoded and white space inside a block becomes
    one space, a line break included. A silent element other than a script or
    style sheet that never ends is taken as empty. Time and memory grow with the length of
    the page, whatever its tags are. ``found`` saves looking for the tags again.
    """
    page = Page()
    parts: list[str] = []
    linked = at = 0
    last: dict[str, int] = {}

    def flush() -> None:
        nonlocal linked
        if parts and (text := plain("".join(parts))):
            page.add(text, linked)
        parts.clear()
        linked = 0

    def text_until(end: int) -> None:
        nonlocal linked
        top = page.open[-1]
        if end > at and not top.silent:
            parts.append(html[at:end])
            linked += (end - at) * top.link

    def closes_later(tag: str, after: int) -> bool:
        if tag not in last:
            last[tag] = max((m.start() for m in re.finditer(f"</{tag}", html, re.I)), default=-1)
        return last[tag] >= after

    for start, end, closing, tag, attributes in found or tags(html):
        text_until(start)
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if tag in TRANSPARENT:
            continue
        if closing:
            if page.places[tag]:
                page.end(page.places[tag][-1])
            continue
        if tag in SIBLINGS:
            open_one = max((page.places[t][-1] for t in SIBLINGS[tag] if page.places[t]), default=0)
            if open_one and open_one >= page.open[-1].holder:
                page.end(open_one)
        if tag in VOID or attributes.endswith("/") and tag not in INLINE and tag not in HOLDERS:
            continue
        page.start(tag, attributes, tag in SILENT and (tag in ("script", "style") or closes_later(tag, end)))
    text_until(len(html))
    flush()
    return page.furnish()
