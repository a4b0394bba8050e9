"""Parse an HTML page into a tree of block elements with visible text blocks as leaves."""

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# HTML elements grouped by layout role. All others are inline and do not split a text block.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = set("article center div form main section table tbody td tr".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address blockquote caption dd details dl dt fieldset figcaption figure".split()
)
_BLOCK_TAGS |= set("hgroup legend li ol p pre summary tfoot th thead ul".split())
_PROSE_TAGS = {"blockquote", "p", "pre", "table"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg".split()
)
_INVISIBLE_TAGS |= {"template", "textarea", "title", "video"}

# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe""".split()
)
# Ambiguous hints: keywords that can also be a section's topic, and hints found on article wrappers.
_TOPIC_WORDS = set(
    "consent cookie cookies menu navigation notice related share social".split()
)
_LAYOUT_HINTS = {"form", "header", "sidebar"}
# Keywords in a visible label that indicate boilerplate, and filler words allowed alongside them.
_LABEL_WORDS = set(
    "ad advert advertisement comments newsletter related replies sponsored".split()
)
_LABEL_FILLER_WORDS = set(
    "articles content links news our posts reader readers stories user".split()
)
# Class prefixes that denote a state or a topic: ``has-sidebar``, ``tag-social``.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}

# Characters that separate links in navigation menus.
_LINK_SEPARATORS = " \t\r\n\xa0|/>-·•»"

_NAME_ATTRIBUTES = ("class", "id", "role")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# As in browsers, content nested beyond this depth is flattened into siblings; no text is lost.
_MAX_DEPTH = 100


class Node(NamedTuple):
    """An element with its class, id and role ``names``, or a text node with its link text length."""

    tag: str
    names: list[str]
    children: list["Node"]
    text: str = ""
    linked: int = 0

    @property
    def is_link(self) -> bool:
        """Whether this is a text node that consists entirely of links."""
        return 0 < len(self.text) <= self.linked

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, dropping hidden content and marked boilerplate that is not article-like."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return _prune_tree(builder.root, ())


def is_boilerplate_label(text: str) -> bool:
    """Return whether text is a boilerplate label, e.g. "Related stories" but not "Related work"."""
    words = set(_NAME_PART_PATTERN.findall(text.lower()))
    return bool(words & _LABEL_WORDS) and words <= _LABEL_WORDS | _LABEL_FILLER_WORDS


def is_hinted(node: Node) -> bool:
    """Return whether an element's markup has boilerplate hints, which other pages may override."""
    return bool(node.names or node.tag in _BOILERPLATE_TAGS) and not _marks(node) <= {
        "header"
    }


def is_likely_article_section(node: Node) -> bool:
    """Return whether an element with boilerplate hints may be article content, e.g. ``related-work``.

    None of its names may consist solely of boilerplate keywords, and it must be structured as prose.
    """
    if node.tag in _BOILERPLATE_TAGS or not _marks(node) <= _TOPIC_WORDS:
        return False
    if any(
        _words(name) and _BOILERPLATE_WORDS.issuperset(_words(name))
        for name in node.names
    ):
        return False
    child_tags = {child.tag for child in node.children}
    is_section = node.tag == "section" or not child_tags.isdisjoint(HEADING_TAGS)
    return node.tag in _PROSE_TAGS | HEADING_TAGS or (
        is_section and bool(child_tags & _PROSE_TAGS)
    )


def serialize_tree(tree: Node) -> bytes:
    """Serialize the tree as compressed JSON to reduce shuffle size."""
    return zlib.compress(
        json.dumps(tree, ensure_ascii=False, separators=(",", ":")).encode()
    )


def deserialize_tree(data: bytes) -> Node:
    """Rebuild a tree from the output of :func:`serialize_tree`."""

    def build_node(
        tag: str, names: list[str], children: list, text: str, link_chars: int
    ) -> Node:
        return Node(
            tag, names, [build_node(*child) for child in children], text, link_chars
        )

    return build_node(*json.loads(zlib.decompress(data)))


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state inherited by its content."""

    tag: str
    block: Node
    depth: int
    is_unseen: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body", [], [])
        self._open = [_OpenElement("body", self.root, 0, False, False)]
        self._open_tags = Counter()
        self._parts, self._unlinked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self.handle_endtag(self._open[-1].block.tag)

        _, block, depth, is_hidden, is_link = self._open[-1]
        is_hidden = is_hidden or tag in _INVISIBLE_TAGS
        names = []
        if attrs:
            attr_values = {name: value or "" for name, value in attrs}
            names = [
                word
                for name in _NAME_ATTRIBUTES
                if name in attr_values
                for word in attr_values[name].split()
            ]
            is_hidden |= "hidden" in attr_values or bool(
                _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
            )
            is_link |= "href" in attr_values
        if tag in _BLOCK_TAGS and depth < _MAX_DEPTH:
            block.children.append(Node(tag, names, []))
            block, depth = block.children[-1], depth + 1
        self._open.append(_OpenElement(tag, block, depth, is_hidden, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if (
                self._open[-1].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _INVISIBLE_TAGS
            ):
                return
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._unlinked += (
                0 if self._open[-1].is_link else len(data.strip(_LINK_SEPARATORS))
            )

    def updatepos(self, i: int, j: int) -> int:
        """Skip the base class's per-tag line and column tracking, which is not needed here."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        del self._open[1:]
        self._end_text()

    def _is_ended_by(self, tag: str) -> bool:
        current_block_tag = self._open[-1].block.tag
        has_implied_end = (
            current_block_tag == "p"
            or current_block_tag in _IMPLIED_END_TAGS.get(tag, ())
        )
        return has_implied_end and not any(
            self._open_tags[invisible_tag] for invisible_tag in _INVISIBLE_TAGS
        )

    def _end_text(self) -> None:
        if not self._parts or self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            leaf = Node(TEXT_TAG, [], [], text, max(len(text) - self._unlinked, 0))
            self._open[-1].block.children.append(leaf)
        self._parts, self._unlinked = [], 0


@lru_cache(4096)
def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_PART_PATTERN.findall(name)]


def _marks(node: Node) -> set[str]:
    hints = {node.tag} & _BOILERPLATE_TAGS
    for words in map(_words, node.names if node.tag != "main" else ()):
        if words and words[0] not in _MODIFIER_WORDS:
            hints |= _BOILERPLATE_WORDS.intersection(words)
    return hints - {"header"} if node.tag in HEADING_TAGS else hints


def _prune_tree(node: Node, ancestors: tuple[str, ...]) -> Node:
    """Drop empty elements and marked boilerplate that can neither contain nor belong to the article."""
    children = node.children
    if hints := _marks(node):
        subtree_tags = {descendant.tag for descendant in node.walk()}
        if "header" in hints and subtree_tags.isdisjoint(["article", "main"]):
            children = _extract_header_content(node, ancestors)
        elif not (
            _may_contain_article(hints, subtree_tags) or is_likely_article_section(node)
        ):
            children = []
    pruned_children = (
        child if child.text else _prune_tree(child, (*ancestors, node.tag))
        for child in children
    )
    return Node(
        node.tag,
        node.names,
        [child for child in pruned_children if child.text or child.children],
    )


def _may_contain_article(hints: set[str], subtree_tags: set[str]) -> bool:
    article_tags = (
        ["article", "main", *HEADING_TAGS] if hints <= _LAYOUT_HINTS else ["h1", "main"]
    )
    return not subtree_tags.isdisjoint(article_tags)


def _extract_header_content(header: Node, ancestors: tuple[str, ...]) -> list[Node]:
    """Keep all of an article header (headline and lead), but at most one heading of a page header."""
    headings = [node for node in header.walk() if node.tag in HEADING_TAGS]
    is_article_header = "article" in ancestors or (headings and len(ancestors) > 1)
    return header.children if is_article_header else headings[:1]
