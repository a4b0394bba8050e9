"""Linear-time byte-pair encoding that uses backtracking instead of applying merges.

A token sequence is the byte-pair encoding of its text if and only if all adjacent pairs are
compatible: encoding their concatenation yields the same pair (Berglund and van der Merwe, 2023).
The encoder therefore scans left to right, tries the longest matching token first, and backtracks
when no token fits. Dead-end positions are never revisited, which bounds the running time.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

_NO_MERGE_RANK = 1 << 29


class BacktrackingEncoder:
    """BPE encoder built from single-character tokens and (left, right, result) merges in rank order."""

    def __init__(
        self, symbols: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        token_texts = {token: symbol for symbol, token in symbols.items()}
        n_tokens = 1 + max([*token_texts, *(merged for _, _, merged in merges)])
        # For each token, the compatibility table stores the rank of the merge that produces it, its
        # left and right parts, and its merge rank with each token that may follow.
        self._pairs = [(-1, None, None, {}) for _ in range(n_tokens)]
        for rank, (left, right, merged) in enumerate(merges):
            # Skip merges whose parts are never adjacent: the resulting token is unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self.are_compatible(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._pairs[merged] = (rank, left, right, {})
                self._pairs[left][-1][right] = rank

        token_ids = {text: token for token, text in token_texts.items()}
        self._lengths = [0] * n_tokens
        self._next_shorter = [None] * n_tokens
        # Matching in reverse reports tokens grouped by start position, longest first.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in token_ids.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (token_ids[p] for p in prefixes if p in token_ids), None
            )
            self._lengths[token] = len(text)
            self._automaton.add_word(text[::-1], token)
        self._automaton.make_automaton()

    def are_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, checking that no cross-boundary merge has priority."""
        pairs, limit = self._pairs, _NO_MERGE_RANK
        left_rank, _, left_tail, merge_ranks = pairs[left]
        right_rank, right_head, _, _ = pairs[right]
        while merge_ranks.get(right, _NO_MERGE_RANK) >= limit:
            if left_rank > right_rank:
                limit = left_rank
                left_rank, _, left_tail, merge_ranks = pairs[left_tail]
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                limit, right = right_rank + 1, right_head
                right_rank, right_head, _, _ = pairs[right]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a string of symbols as token ids."""
        # Positions count the remaining symbols, so the end of the word is position 0.
        longest_match, last_pos = [None], -1
        for pos, token in self._automaton.iter(word[::-1]):
            if pos > last_pos:
                longest_match.append(token)
                last_pos = pos
        tokens = []
        remaining = len(word)
        is_dead_end = bytearray(len(word) + 1)
        lengths = self._lengths
        are_compatible = self.are_compatible
        candidate = longest_match[remaining]
        while remaining:
            next_remaining = remaining - lengths[candidate]
            if not is_dead_end[next_remaining] and (
                not tokens or are_compatible(tokens[-1], candidate)
            ):
                tokens.append(candidate)
                remaining = next_remaining
                candidate = longest_match[next_remaining]
            elif (candidate := self._next_shorter[candidate]) is None:
                is_dead_end[remaining] = True
                candidate = tokens.pop()
                remaining += lengths[candidate]
        return tokens
