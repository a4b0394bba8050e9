"""Change point detection for short, piecewise-constant series."""

import numpy as np


def find_change_points(
    values: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the segment start indices that minimize squared error plus ``penalty`` per segment.

    Uses optimal partitioning with PELT pruning (Killick, Fearnhead and Eckley, 2012): a candidate
    that costs more than the best one plus the penalty can never become optimal. Ties go to the
    longest final segment. A run of equal values is never split and takes a single iteration.
    """
    run_starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    terms = weights, weights * (values - np.median(values))
    sizes, sums = (
        np.r_[0, np.add.reduceat(term, run_starts).cumsum()] for term in terms
    )
    # The sum of squared values is the same for every segmentation, so the costs omit it.
    costs = np.zeros(len(sizes))
    last_start = np.zeros(len(sizes), int)
    starts = np.zeros(1, int)
    for end in range(1, len(sizes)):
        candidate_costs = costs[starts] - (sums[end] - sums[starts]) ** 2 / (
            sizes[end] - sizes[starts]
        )
        best = candidate_costs.argmin()
        costs[end], last_start[end] = candidate_costs[best] + penalty, starts[best]
        starts = np.append(starts[candidate_costs <= costs[end]], end)

    change_points = [last_start[-1]]
    while change_points[-1]:
        change_points.append(last_start[change_points[-1]])
    return run_starts[change_points[::-1]]
