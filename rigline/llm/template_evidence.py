"""Per-host statistics for detecting template (boilerplate) text.

Frequencies are counted per *story*, a group of near-duplicate pages. Pages belong to the same story
if their ``article`` has the same headline, or if they differ only in a few short texts, such as the
fetch timestamp. Text shared only within a story is not template. Any other page is its own story.

Counts are keyed by DOM *paths*, which are comparable across all pages of a host, so counts can be
merged. A node's exact path consists of the tags, selector names and positions among matching
sibling containers, from the root down. Its loose path uses only tags, so it still matches constant
text whose container has been moved or renamed.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from rigline.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Node

# Above this count, matching sibling containers form a list and share a position, like paragraphs.
_MAX_DISTINCT_SIBLINGS = 8
# A text is constant if it appears in at least this fraction of the stories containing its path.
_CONSTANT_TEXT_RATIO = 0.8
# Headings, and texts of at least this length or half that of the longest text, identify a page if
# they make up more than this fraction of its prose.
_LONG_TEXT, _TELLING_SHARE = 80, 0.8

# Sentinel text fingerprint used to count occurrences of the path itself.
ANY_TEXT = 0

Label = tuple[str, ...]


class PathFingerprints(NamedTuple):
    """Fingerprints of a node's exact and loose paths."""

    exact: int
    loose: int


@dataclass
class Evidence:
    """Story counts per (path, text) pair, and distinct text counts per exact path.

    Entries seen in only one story may be omitted. ``lone_names`` holds the selector names that
    occur in only one story.
    """

    host: str
    lone_names: Collection[str]
    stories: Counter[tuple[int, int]]
    n_texts: Counter[int]

    @classmethod
    def of(cls, pages: Sequence[Node]) -> "Evidence":
        """Build the evidence for a host from its complete set of pages."""
        story_pages = [(fingerprint_story(page), page) for page in pages]
        story_names = {
            (story, name)
            for story, page in story_pages
            for name in extract_selector_names(page)
        }
        singleton_names = {
            name
            for name, n in Counter(name for _, name in story_names).items()
            if n == 1
        }
        occurrences = {
            (story, *entry)
            for story, page in story_pages
            for entry in collect_path_occurrences(page, "", singleton_names)
        }
        story_path_texts = {
            (story, path, text) for story, *paths, text in occurrences for path in paths
        }
        exact_path_texts = {
            (exact, text) for _, exact, _, text in occurrences if text != ANY_TEXT
        }
        story_counts = Counter((path, text) for _, path, text in story_path_texts)
        return cls(
            "",
            singleton_names,
            story_counts,
            Counter(path for path, _ in exact_path_texts),
        )

    def is_constant(self, paths: PathFingerprints, text: str, min_stories: int) -> bool:
        """Return whether, for either path, nearly all stories containing it have this text there."""
        text_hash = fingerprint(text)
        for path in paths:
            if (text_count := self.stories.get((path, text_hash), 1)) > 1:
                path_count = self.stories[path, ANY_TEXT]
                if (
                    path_count >= min_stories
                    and text_count >= _CONSTANT_TEXT_RATIO * path_count
                ):
                    return True
        return False

    def takes_turns(self, paths: PathFingerprints, text: str) -> bool:
        """Return whether the text is one of a few values that recur at this path across stories."""
        is_shared = self.stories.get((paths.exact, fingerprint(text)), 1) > 1
        return (
            is_shared
            and 4 * self.n_texts[paths.exact] <= self.stories[paths.exact, ANY_TEXT]
        )


def fingerprint(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return xxh3_64_intdigest(text.encode()) - 2**63


def fingerprint_story(page: Node) -> int:
    """Hash the first headline inside an article, falling back to the page's salient texts."""
    articles = (node for node in page.walk() if node.tag == "article")
    h1_nodes = (
        node for article in articles for node in article.walk() if node.tag == "h1"
    )
    headline = next(
        (node.text for h1 in h1_nodes for node in h1.walk() if node.text), None
    )
    return fingerprint(headline or "\n".join(_extract_salient_texts(page)))


def _extract_salient_texts(page: Node) -> list[str]:
    """Return the headings and long texts if they dominate the prose, otherwise all texts."""
    leaves = [
        (node.tag, leaf) for node in page.walk() for leaf in node.children if leaf.text
    ]
    prose = [
        (tag, leaf.text)
        for tag, leaf in leaves
        if tag in HEADING_TAGS or not leaf.is_link
    ]
    min_length = min(_LONG_TEXT, max((len(text) for _, text in prose), default=0) / 2)
    salient = [
        text for tag, text in prose if tag in HEADING_TAGS or len(text) >= min_length
    ]
    is_representative = sum(map(len, salient)) > _TELLING_SHARE * sum(
        len(text) for _, text in prose
    )
    return salient if is_representative else [leaf.text for _, leaf in leaves]


def extract_selector_names(page: Node) -> list[str]:
    """Return the distinct classes, ids and roles in the page."""
    return sorted({name for node in page.walk() for name in node.names})


def label_children(
    node: Node, singleton_names: Collection[str]
) -> list[tuple[Label, int, Node]]:
    """Return each child with its label and position among matching containers (0 in a list)."""
    # Ignore names unique to one story, like ``post-17``, so equivalent nodes get the same label.
    labels = [
        (
            child.tag,
            *sorted({name for name in child.names if name not in singleton_names}),
        )
        for child in node.children
    ]
    label_counts = dict.fromkeys(labels, 0)
    positions = []
    for label in labels:
        label_counts[label] += label[0] in CONTAINER_TAGS
        positions.append(label_counts[label])
    return [
        (label, position if label_counts[label] <= _MAX_DISTINCT_SIBLINGS else 0, child)
        for label, position, child in zip(labels, positions, node.children)
    ]


def iter_node_paths(
    page: Node, host: str, singleton_names: Collection[str]
) -> Iterator[tuple[Node, PathFingerprints]]:
    """Yield each node with its paths, which are prefixed by host so hosts never share a path."""
    stack = [
        (
            page,
            PathFingerprints(
                fingerprint(f"exact {host}"), fingerprint(f"loose {host}")
            ),
        )
    ]
    while stack:
        node, paths = stack.pop()
        yield node, paths
        for label, position, child in (
            label_children(node, singleton_names) if node.children else ()
        ):
            exact = fingerprint(f"{paths.exact} {position} {' '.join(label)}")
            stack.append(
                (
                    child,
                    PathFingerprints(exact, fingerprint(f"{paths.loose} {child.tag}")),
                )
            )


def collect_path_occurrences(
    page: Node, host: str, singleton_names: Collection[str]
) -> set[tuple[int, int, int]]:
    """Return the page's (exact path, loose path, text) hashes, including :data:`ANY_TEXT` entries."""
    occurrences = set()
    for node, paths in iter_node_paths(page, host, singleton_names):
        occurrences.add((*paths, ANY_TEXT))
        if node.text:
            occurrences.add((*paths, fingerprint(node.text)))
    return occurrences
