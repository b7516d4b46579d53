"""Parse a page's block elements and text from HTML that may be malformed or truncated."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|hidden|style", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-ads" or "tag-social" describe an element's features rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by their effect on text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = (
    HEADING_TAGS
    | frozenset("p pre blockquote li dt dd caption figcaption address summary".split())
    | {TEXT_TAG}
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg video audio object".split()
)
_CONTAINER_TAGS = frozenset(
    "article main section div header ul ol dl table tr td th figure details center".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate around the main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)


@dataclass(eq=False)
class Node:
    """An HTML element. Matching sibling paragraphs, list items or text runs share a single node."""

    index: int
    parent: "Node | None"
    tag: str
    names: str = ""
    ordinal: int = 0
    is_furniture: bool = False
    children: dict[tuple[str, str, bool, int], "Node"] = field(default_factory=dict)
    seen: dict[tuple[str, str], int] = field(default_factory=dict)


class Outline:
    """A parsed page. ``nodes`` lists parents before children; ``blocks`` holds (node, text, link character count) in page order."""

    def __init__(self, markup: str):
        self.nodes = [Node(0, None, "body")]
        self.blocks: list[tuple[Node, str, int]] = []
        self._open = [self.nodes[0]]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), bool(is_end_tag), attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        self._pending.append(
            html.unescape(re.sub(r"&#\d{12,};?", "�", raw)) if "&" in raw else raw
        )
        if self._in_link:
            self._link_chars += len(raw)

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if tag in _BREAK_TAGS:
            self._pending.append(" ")
        elif is_end_tag:
            self._end_element(tag)
        elif tag not in _IGNORED_TAGS:
            self._start_element(tag, attributes)

    def _start_element(self, tag: str, attributes: str) -> None:
        keywords, is_hidden = _parse_attributes(attributes)
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
        if tag not in _BLOCK_TAGS and self._open[-1].tag == "pre":
            keywords = []
        in_article = self._open_tags["article"] or self._open_tags["main"]
        is_site_header = (tag == "header" or "header" in keywords) and not in_article
        has_boilerplate_keyword = (
            tag not in HEADING_TAGS and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        is_boilerplate = (
            is_hidden
            or is_site_header
            or has_boilerplate_keyword
            or tag in _BOILERPLATE_TAGS
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate and not self._open_tags[tag]:
            return
        self._end_block()
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif attributes.endswith("/"):
            return
        self._open.append(self._child(tag, " ".join(keywords), is_boilerplate))
        self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            if text:
                self.blocks.append(
                    (
                        self._child(TEXT_TAG, "", False),
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pending, self._link_chars = [], 0

    def _child(self, tag: str, names: str, is_boilerplate: bool) -> Node:
        parent, ordinal = self._open[-1], 0
        if tag not in PROSE_TAGS:
            ordinal = parent.seen[tag, names] = parent.seen.get((tag, names), -1) + 1
        key = (tag, names, is_boilerplate, ordinal)
        if key not in parent.children:
            parent.children[key] = Node(
                len(self.nodes), parent, tag, names, ordinal, is_boilerplate
            )
            self.nodes.append(parent.children[key])
        return parent.children[key]


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, excluding page-specific numbers, and whether it is hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return [], False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)], is_hidden
