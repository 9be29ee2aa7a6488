"""Streaming HTML parser that emits one line per text block, along with its structural context."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_GROUPING_TAGS = frozenset(
    "address center details dl fieldset figure ol table tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTENT_PRIORITY = {"main": 1, "article": 2}
_CLOSED_BY_SIBLING = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer foot footer header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply responses share side sidebar signup
    social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Class name prefixes that indicate a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text, the tag count since the previous line, and its context. Regions are numbered in page order.

    ``standing`` is the content priority: 2 inside an article element, otherwise 1 inside the main element, else 0.
    """

    text: str
    link_chars: int
    tags: int
    block: str
    region: int
    standing: int
    is_furniture: bool


class _Element(NamedTuple):
    """An open element's inheritable state. ``region`` applies to its own text, ``inner_region`` to its children."""

    tag: str = ""
    block: str = "body"
    region: int = 0
    inner_region: int = 0
    standing: int = 0
    furniture: str = ""
    is_link: bool = False
    is_hidden: bool = False


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    """HTML parser that tracks a stack of open elements instead of building a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = self._regions = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._start_block(tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._child(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            elem = self._open[-1]
            line = Line(
                text,
                self._link_chars,
                self._tags,
                elem.block,
                elem.region,
                elem.standing,
                bool(elem.furniture),
            )
            self.lines.append(line)
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _start_block(self, tag: str) -> None:
        """Flush the current line and close any elements that this start tag implicitly ends."""
        if not self._open[-1].is_hidden:
            self.end_line()
        if (
            tag != "br"
            and self._open_tags["p"]
            and not any(self._open_tags[name] for name in _NON_TEXT_TAGS)
        ):
            self._close("p")
        if self._open[-1].block in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close(self._open[-1].block)
        if tag == "h1":
            self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Clear form and keyword boilerplate flags on the main heading's ancestors, which only wrap the content."""
        depth = len(self._open) - 1
        while self._open[depth].furniture in ("form", "named"):
            self._open[depth] = self._open[depth]._replace(furniture="")
            depth -= 1

    def _close(self, tag: str) -> None:
        while True:
            innermost = self._open[-1].tag
            if innermost in _BLOCK_TAGS and not self._open[-1].is_hidden:
                self.end_line()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost == tag:
                return

    def _child(
        self, parent: _Element, tag: str, attrs: dict[str, str | None]
    ) -> _Element:
        (
            _,
            block,
            region,
            inner_region,
            priority,
            boilerplate_kind,
            is_link,
            is_hidden,
        ) = parent
        has_keyword = tag not in ("body", "html", "main") and any(
            _has_boilerplate_name(attrs[name])
            for name in ("class", "id", "role")
            if attrs.get(name)
        )
        is_hidden |= (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
        )
        if tag not in _BLOCK_TAGS:
            is_hidden = is_hidden or (
                has_keyword
                and not self._open_tags["pre"]
                and not self._open_tags["code"]
            )
            is_link = is_link or (tag == "a" and "href" in attrs)
            return _Element(
                tag,
                block,
                region,
                inner_region,
                priority,
                boilerplate_kind,
                is_link,
                is_hidden,
            )

        own_priority = _CONTENT_PRIORITY.get(tag) or _CONTENT_PRIORITY.get(
            attrs.get("role"), 0
        )
        if own_priority and (boilerplate_kind == "form" or tag == "main"):
            boilerplate_kind = ""
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and priority):
            boilerplate_kind = tag
        elif has_keyword and tag not in HEADING_TAGS:
            boilerplate_kind = boilerplate_kind or "named"
        region = inner_region
        # An article is a single region regardless of nesting. Sections of the main element also share one region.
        if (
            priority < 2
            and (own_priority or tag in _CONTAINER_TAGS)
            and not (priority and tag == "section")
        ):
            self._regions += 1
            inner_region = self._regions
            if own_priority:
                priority, region = own_priority, inner_region
        return _Element(
            tag,
            tag,
            region,
            inner_region,
            priority,
            boilerplate_kind,
            is_link,
            is_hidden,
        )


@lru_cache(maxsize=4096)
def _has_boilerplate_name(attr_value: str) -> bool:
    for name in attr_value.split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if (
            parts
            and parts[0] not in _QUALIFIERS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(parts)
        ):
            return True
    return False
