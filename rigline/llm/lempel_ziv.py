"""Relative Lempel-Ziv parsing of one document against reference text (Kuruppu et al., 2010).

The document is split greedily into factors, each the longest word sequence found in the reference.
A sufficiently long factor is itself a duplicate. A factor boundary can also fall inside a duplicate,
but only once, because the factor starting there extends to the duplicate's end. It is therefore
enough to check boundaries between adjacent factors whose combined length meets the minimum.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

Span = tuple[int, int]

# Longer references are indexed and matched in chunks of this size to bound memory usage.
_WORDS_PER_INDEX = 200_000


class ReferenceIndex:
    """Suffix automaton whose paths from state 0 are the reference's contiguous word sequences."""

    def __init__(self, words: Iterable[bytes | None]):
        transitions = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][word]
            if depths[next_state] > depths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                suffix_links.append(suffix_links[next_state])
                depths.append(depths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._moves = transitions
        self._links = suffix_links
        self._depths = depths

    def boundaries(self, words: Sequence[bytes]) -> list[int]:
        """Return factor start offsets, then the end offset. An unknown word is its own factor."""
        transitions, state, starts = self._moves, None, []
        for position, word in enumerate(words):
            if state is None or (state := transitions[state].get(word)) is None:
                starts.append(position)
                state = transitions[0].get(word)
        return [*starts, len(words)]

    def matches(
        self, words: Sequence[bytes], window: Span, min_words: int
    ) -> Iterator[Span]:
        """Yield the longest match of at least ``min_words`` for each end position in ``window``."""
        transitions, state, length = self._moves, 0, 0
        for position in range(*window):
            while state and words[position] not in transitions[state]:
                state = self._links[state]
                length = self._depths[state]
            state = transitions[state].get(words[position], 0)
            length = length + 1 if state else 0
            if length >= min_words:
                yield position + 1 - length, position + 1


def find_duplicate_spans(
    words: Sequence[bytes], reference: Sequence[bytes | None], min_words: int
) -> list[Span]:
    """Return the disjoint spans covered by sequences of ``min_words`` words found in the reference.

    ``None`` in the reference separates non-contiguous passages.
    """
    spans: list[Span] = []
    for offset in range(0, len(reference), _WORDS_PER_INDEX):
        index = ReferenceIndex(
            reference[offset : offset + _WORDS_PER_INDEX + min_words - 1]
        )
        factors = list(pairwise(index.boundaries(words)))
        spans += [(start, end) for start, end in factors if end - start >= min_words]
        for (start, boundary), (_, end) in pairwise(factors):
            if end - start >= min_words > min(boundary - start, end - boundary):
                window = max(start, boundary - min_words + 1), min(
                    end, boundary + min_words - 1
                )
                spans += index.matches(words, window, min_words)
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
