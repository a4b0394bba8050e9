"""Wrapper induction: separate template from main content using pages from the same host.

The wrapper is a tree of *slots*. Each page is aligned with it by simple tree matching (Yang, 1991),
and unmatched nodes become new slots, as in partial tree alignment (Zhai and Liu, 2005). Text that
repeats in a slot across pages is template. The content region is the one whose slots have the most
varying text on average, so short articles are located using the position of long ones.

Template text is identified from the host-wide :class:`Evidence`; the aligned pages may be only a
small sample. The region is selected first. Its own list items and table cells, and any heading
followed by content, are then retained no matter how often the host repeats them. Elements with
boilerplate hints in their markup are dropped unless the evidence shows they contain the article.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import takewhile
from operator import add
from typing import NamedTuple

from rigline.llm.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    is_boilerplate_label,
    is_hinted,
    is_likely_article_section,
)
from rigline.llm.template_evidence import (
    ANY_TEXT,
    Evidence,
    Label,
    PathFingerprints,
    label_children,
    extract_selector_names,
    iter_node_paths,
    fingerprint_story,
)

# Two articles are enough evidence to select the content region, but not to remove text from it.
_STORIES_TO_WEIGH, _STORIES_TO_CUT = 2, 3
# Score multiplier for a subtree that contains an h1, article or main element.
_LANDMARK_BONUS = 4
# A region whose ratio of constant to varying text exceeds this is a republished article body.
_REPUBLISHED_THRESHOLD = 5
# Lists and tables, whose short entries naturally repeat across articles.
_LISTING_TAGS = {"dl", "ol", "table", "ul"}


@dataclass(eq=False)
class Slot:
    """A position in the host's layout, with its aligned articles and the paths of each text."""

    label: tuple[str, ...]
    children: list["Slot"]
    nodes: list[Node]
    texts: dict[str, set[PathFingerprints]]
    stories: set[int]
    weight: float = 0.0
    has_prose: bool = False

    def is_constant(self, text: str, evidence: Evidence, min_stories: int) -> bool:
        """Return whether the text is constant on any of its paths in this slot."""
        return any(
            evidence.is_constant(paths, text, min_stories) for paths in self.texts[text]
        )


class _Place(NamedTuple):
    """Traversal context for a node in the content region.

    ``prose_around`` is the weight of the paragraphs that are siblings of the node or its ancestors.
    ``is_boxed`` is true inside a container that weighs less than those paragraphs. ``is_own`` is
    true inside a list, table or heading that belongs to the article regardless of its text.
    """

    in_article: bool = False
    prose_around: float = 0.0
    is_boxed: bool = False
    is_own: bool = False

    def inside(self, node: Node, prose_weight: float) -> "_Place":
        in_content = self.in_article or self.prose_around > 0
        return _Place(
            in_article=self.in_article or node.tag in ("article", "h1"),
            prose_around=self.prose_around + prose_weight,
            is_boxed=self.is_boxed,
            is_own=self.is_own or (in_content and node.tag in _LISTING_TAGS),
        )


def extract_main_texts(
    pages: Sequence[Node], evidence: Evidence | None = None
) -> list[str]:
    """Return each page's content blocks joined by newlines. Duplicate pages are counted once.

    If the host's ``evidence`` is omitted, it is computed from the given pages alone.
    """
    keys = [tuple((node.tag, node.text) for node in page.walk()) for page in pages]
    unique_pages = dict(zip(keys, pages))
    wrapper = Wrapper(list(unique_pages.values()), evidence or Evidence.of(pages))
    texts = {
        key: "\n".join(wrapper.extract(page)) for key, page in unique_pages.items()
    }
    return [texts[key] for key in keys]


class Wrapper:
    """A content extractor built from the aligned DOM trees of a set of pages."""

    def __init__(self, pages: Sequence[Node], evidence: Evidence):
        # Selector names unique to one of several pages, like ``post-17``, must not block alignment.
        name_counts = Counter(
            name for page in pages for name in extract_selector_names(page)
        )
        ignored_names = {
            name for name, count in name_counts.items() if count == 1 < len(pages)
        }
        self._evidence = evidence
        self._paths = {
            id(node): paths
            for page in pages
            for node, paths in iter_node_paths(page, evidence.host, evidence.lone_names)
        }
        root, *other_outlines = (
            _build_outline(
                [page], ("body",), ignored_names, fingerprint_story(page), self._paths
            )
            for page in pages
        )
        for outline in other_outlines:
            _merge_outline(root, outline, match_trees(root, outline)[1])
        self._slots = {
            id(node): slot for slot in _iter_slots(root) for node in slot.nodes
        }
        self._is_insert = cache(
            partial(_is_insert, evidence=evidence, paths=self._paths)
        )
        self._constant = {
            id(node)
            for slot in _iter_slots(root)
            for node in (slot.nodes if slot.texts else ())
            if slot.is_constant(node.text, evidence, _STORIES_TO_WEIGH)
        }
        self._furniture = {
            id(node) for page in pages for node in self._find_furniture(page)
        }
        for page in pages:
            self._weigh(page)

    def extract(self, page: Node) -> list[str]:
        """Return the text blocks of the content region, preceded by the headline and lead."""
        path = [page]
        while path[-1].tag != "article" and (child := self._dominant_child(path[-1])):
            path.append(child)
        if self._is_republished(page, path[-1]):
            return Wrapper([page], Evidence.of([page])).extract(page)
        parts = (*self._opening(path), path[-1])
        return [text for part in parts for text in self._blocks(part, _Place())]

    def _is_republished(self, page: Node, region: Node) -> bool:
        """Return whether the body was mistaken for template, e.g. reused under other headlines."""
        body = [*self._body(region)]
        constant_chars = sum(len(node.text) for node in body if not self._varies(node))
        if body:
            return constant_chars > _REPUBLISHED_THRESHOLD * (
                sum(len(node.text) for node in body) - constant_chars
            )
        is_always_empty = not any(
            any(self._body(aligned)) for aligned in self._slots[id(region)].nodes
        )
        return is_always_empty and not all(map(self._varies, self._body(page)))

    def _body(self, node: Node) -> Iterator[Node]:
        """Yield the text nodes of a subtree, excluding headings, links and boilerplate."""
        if node.text and not node.is_link:
            yield node
        for child in self._children(node) if node.tag not in HEADING_TAGS else ():
            yield from self._body(child)

    def _opening(self, path: list[Node]) -> list[Node]:
        """Return the preceding headline for a region that has none.

        The paragraphs between the two are included if they share a container.
        """
        page, region = path[0], path[-1]
        if any(node.tag == "h1" for node in region.walk()):
            return []
        preceding = list(takewhile(lambda node: node is not region, page.walk()))
        h1_indices = [
            i
            for i, node in enumerate(preceding)
            if node.tag == "h1" and self._weight(node)
        ]
        if not h1_indices:
            return []
        headline, *between = preceding[h1_indices[-1] :]
        shares_container = any(
            child is headline for box in path[1:] for child in box.children
        )
        return [
            headline,
            *(node for node in between if shares_container and node.tag == "p"),
        ]

    def _blocks(self, node: Node, context: _Place) -> list[str]:
        """Return a node's retained text blocks. A heading is kept if any of its section is."""
        slot = self._slots[id(node)]
        if node.text:
            return [node.text] if self._stays(node, slot, context) else []
        context = context.inside(node, self._own_prose(node))
        retained = []
        next_level = "h0"
        for child in reversed(self._children(node)):
            child_slot = self._slots[id(child)]
            is_minor = child_slot.weight < context.prose_around
            if is_minor and self._is_insert(child_slot, slot):
                continue
            is_boxed = context.is_boxed or (is_minor and child.tag == "div")
            is_own = context.is_own or (
                child.tag in HEADING_TAGS and child.tag < next_level
            )
            blocks = self._blocks(child, _Place(*context[:2], is_boxed, is_own))
            # Body text can follow any heading; a heading only counts towards higher-level ones.
            if blocks:
                next_level = child.tag if child.tag in HEADING_TAGS else "h7"
            retained += reversed(blocks)
        return retained[::-1]

    def _stays(self, node: Node, slot: Slot, context: _Place) -> bool:
        text = node.text
        if context.is_own and not node.is_link:
            return True
        if context.is_boxed and self._evidence.takes_turns(self._paths[id(node)], text):
            return False
        # Outside an article or headline, a link-only slot is a navigation menu.
        if not (slot.has_prose or context.in_article):
            return False
        return self._varies(node) or not slot.is_constant(
            text, self._evidence, _STORIES_TO_CUT
        )

    def _find_furniture(self, page: Node) -> Iterator[Node]:
        """Yield elements with boilerplate hints, unless their varying text indicates content.

        A likely article section is exempt if it has any varying text. A container is exempt if it
        has the title and most of the page's varying text.
        """
        for node in filter(is_hinted, page.walk()):
            varying_chars = self._varying_prose(node)
            if not (
                (varying_chars or node.tag in HEADING_TAGS)
                and is_likely_article_section(node)
            ):
                has_title = any(
                    descendant.tag in ("h1", "main") for descendant in node.walk()
                )
                has_title = has_title or not self._has_free_title(page)
                if not (
                    has_title and varying_chars > self._varying_prose(page, beside=node)
                ):
                    yield node

    def _varying_prose(self, node: Node, beside: Node | None = None) -> int:
        if node.text:
            return len(node.text) - node.linked if self._varies(node) else 0
        other_children = (child for child in node.children if child is not beside)
        return sum(self._varying_prose(child, beside) for child in other_children)

    def _has_free_title(self, node: Node) -> bool:
        """Return whether a varying article or heading lies outside headers and hinted elements."""
        if node.tag == "header" or is_hinted(node):
            return False
        if node.tag == "article" or node.tag in HEADING_TAGS:
            return self._varying_prose(node) > 0
        return any(map(self._has_free_title, node.children))

    def _children(self, node: Node) -> list[Node]:
        return [child for child in node.children if id(child) not in self._furniture]

    def _varies(self, node: Node) -> bool:
        return id(node) not in self._constant

    def _weigh(self, node: Node) -> float:
        """Weight each slot by its varying non-link text.

        Among sibling records with the same label, only the longest counts.
        """
        slot = self._slots[id(node)]
        weight_by_label = defaultdict(int)
        for child in self._children(node) if node.children else ():
            label = self._slots[id(child)].label
            combine = max if _is_record(child) else add
            weight_by_label[label] = combine(weight_by_label[label], self._weigh(child))
        weight = (
            self._varying_prose(node) if node.text else sum(weight_by_label.values())
        )
        slot.weight += weight / len(slot.nodes)
        slot.has_prose |= len(node.text) > node.linked
        return weight

    def _weight(self, node: Node) -> float:
        return self._slots[id(node)].weight

    def _own_prose(self, node: Node) -> float:
        return sum(
            self._weight(child)
            for child in node.children
            if child.tag in ("p", TEXT_TAG)
        )

    def _dominant_child(self, node: Node) -> Node | None:
        """Return the single child container that holds the node's main content, if any."""

        def score(child: Node) -> float:
            has_landmark = any(
                descendant.tag in ("article", "h1", "main")
                for descendant in child.walk()
            )
            return self._weight(child) * (_LANDMARK_BONUS if has_landmark else 1)

        containers = [
            child for child in self._children(node) if child.tag in CONTAINER_TAGS
        ]
        if not containers:
            return None
        best = max(containers, key=score)
        label = self._slots[id(best)].label
        n_same_label = sum(
            self._slots[id(child)].label == label for child in containers
        )
        if best.tag in ("article", "main") and n_same_label == 1:
            return best
        # Repeated sections and paragraph-like containers form one text; bare containers are layout.
        is_in_series = n_same_label > 1 and (len(label) > 1 or not _is_record(best))
        prose_weight = self._own_prose(node)
        is_article_start = prose_weight and any(
            child.tag == "h1" for child in node.children
        )
        if is_in_series or is_article_start or 3 * prose_weight > score(best):
            return None
        return best if 2 * score(best) > sum(map(score, containers)) else None


def match_trees(first: Slot, second: Slot) -> tuple[int, list[tuple]]:
    """Return the size and pairs of a maximum top-down matching that preserves labels and order.

    Each pair holds the indices of two matched children and the pairs within their subtrees. The
    dynamic programming table is sparse: one entry per index in ``second`` where the best size grows.
    """
    indices_by_label = defaultdict(list)
    for j, child in enumerate(second.children):
        indices_by_label[child.label].append(j)
    ends, sizes, chains = [-1], [0], [None]
    for i, child in enumerate(first.children):
        for j in reversed(indices_by_label[child.label]):
            size, child_pairs = match_trees(child, second.children[j])
            insert_at = bisect_left(ends, j)
            size += sizes[insert_at - 1]
            if size > sizes[bisect_right(ends, j) - 1]:
                dominated = slice(insert_at, bisect_right(sizes, size))
                chains[dominated] = [((i, j, child_pairs), chains[insert_at - 1])]
                ends[dominated], sizes[dominated] = [j], [size]
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return sizes[-1] + 1, pairs[::-1]


def _is_record(node: Node) -> bool:
    """Return whether the node is a container with several children, such as a comment or teaser."""
    return node.tag in ("article", "div", "li", "td", "tr") and len(node.children) > 1


def _is_insert(
    box: Slot, parent: Slot, evidence: Evidence, paths: dict[int, PathFingerprints]
) -> bool:
    """Return whether a container in an article is a comment, link list or labelled boilerplate."""
    if box.label[0] not in ("article", "div", "li", "section", "ul"):
        return False
    tags = {slot.label[0] for slot in _iter_slots(box)}
    if "h1" in tags:
        return False
    constant_nodes, varying_nodes = [], []
    for slot in _iter_slots(box):
        for node in slot.nodes if slot.texts else ():
            is_constant = slot.is_constant(node.text, evidence, _STORIES_TO_CUT)
            (constant_nodes if is_constant else varying_nodes).append(node)
    first_text_node = next(node for node in box.nodes[0].walk() if node.text)
    has_boilerplate_label = first_text_node in constant_nodes and is_boilerplate_label(
        first_text_node.text
    )
    has_only_links = all(node.is_link for node in varying_nodes)
    # Comments appear as repeated siblings, each with the same reply link.
    n_same_label = sum(
        len(slot.nodes) for slot in parent.children if slot.label == box.label
    )
    has_reply_link = tags.isdisjoint(HEADING_TAGS) and any(
        node.is_link for node in constant_nodes
    )
    is_comment = box.label[0] == "article" or (
        has_reply_link and n_same_label > len(parent.nodes)
    )
    host_story_counts = (
        evidence.stories[paths[id(node)].exact, ANY_TEXT] for node in box.nodes
    )
    is_link_list = (
        has_only_links and max(len(box.stories), *host_story_counts) >= _STORIES_TO_CUT
    )
    return is_comment or has_boilerplate_label or is_link_list


def _build_outline(
    nodes: list[Node],
    label: Label,
    ignored_names: Collection[str],
    story_id: int,
    paths: dict[int, PathFingerprints],
) -> Slot:
    """Build the slot for equivalent nodes of one page, recursively grouping repeated children."""
    groups = defaultdict(list)
    for node in nodes:
        for child_label, position, child in (
            label_children(node, ignored_names) if node.children else ()
        ):
            groups[child_label, position].append(child)
    children = [
        _build_outline(members, child_label, ignored_names, story_id, paths)
        for (child_label, _), members in groups.items()
    ]
    texts = {}
    for node in nodes:
        if node.text:
            texts.setdefault(node.text, set()).add(paths[id(node)])
    return Slot(label, children, nodes, texts, {story_id})


def _merge_outline(slot: Slot, outline: Slot, pairs: list[tuple]) -> None:
    """Merge a page's outline into ``slot``, inserting unmatched children before the next match."""
    slot.stories |= outline.stories
    slot.nodes += outline.nodes
    for text, paths in outline.texts.items():
        slot.texts.setdefault(text, set()).update(paths)
    children, next_i, next_j = [], 0, 0
    for i, j, child_pairs in pairs:
        _merge_outline(slot.children[i], outline.children[j], child_pairs)
        children += [
            *slot.children[next_i:i],
            *outline.children[next_j:j],
            slot.children[i],
        ]
        next_i, next_j = i + 1, j + 1
    slot.children = [*children, *slot.children[next_i:], *outline.children[next_j:]]


def _iter_slots(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _iter_slots(child)
