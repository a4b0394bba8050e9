"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from rigline.llm.arrays import sizes_to_offsets, ranges


def decode_best_paths(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels along each sequence's best path, given ``scores[label, position]``.

    Ties are broken by keeping the current label, then by choosing the lower label.
    """
    if not offsets[-1]:
        return np.zeros(0, np.int64)
    gaps = _compute_score_gaps(scores, offsets, penalty)
    starts = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0]

    # The best path to a label switches into it wherever its previous score gap exceeds the penalty.
    is_run_start = np.roll(gaps < -penalty, 1, axis=1)
    is_run_start[:, starts] = True
    backpointers = np.maximum.accumulate(
        is_run_start * np.arange(offsets[-1], dtype=np.int32), axis=1
    )

    path = np.empty(offsets[-1], np.int64)
    while len(ends):
        labels = gaps[:, ends - 1].argmax(axis=0)
        run_starts = backpointers[labels, ends - 1]
        path[ranges(run_starts, ends - run_starts)] = np.repeat(
            labels, ends - run_starts
        )
        starts, ends = starts[run_starts > starts], run_starts[run_starts > starts]
    return path


def _compute_score_gaps(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score for each label and position, relative to that position's best.

    Positions are processed in time-major order, longest sequence first, so that each time step
    across all sequences is a contiguous slice.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = ranges(0, lengths)
    step_offsets = sizes_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, lengths)

    gaps = np.empty(scores.shape, scores.dtype)
    gaps[:, packed_indices] = scores
    previous = np.zeros((len(scores), step_offsets[1]), scores.dtype)
    for start, end in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
        current = gaps[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    return gaps.take(packed_indices, axis=1)
