"""Bin packing using the bin completion branch-and-bound algorithm (Korf, 2003).

Items of equal length are interchangeable, so the search only tracks the remaining item count for each length.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from stayline.llm.best_fit import best_fit_decreasing

BinCompletion = tuple[int, ...]


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> tuple[list[list[int]], bool]:
    """Return the item indices in each bin and whether the bin count is proven optimal.

    Best-fit decreasing provides the initial incumbent. The search opens a bin with the largest remaining item
    and tries its undominated completions, fullest first. A branch is pruned once its accumulated waste plus a
    lower bound on the remaining waste rules out beating the incumbent. The incumbent is returned after at most
    ``max_steps`` steps, so all items are always packed and the result is never worse than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    item_counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    total_length = sum(lengths)
    min_bins = -(-(total_length + _waste_lower_bound(item_counts)) // capacity)
    waste_budget = (
        len(incumbent) - 1
    ) * capacity - total_length  # Maximum waste that still beats the incumbent.

    path: list[BinCompletion] = []
    branches = [_generate_completions(item_counts)] if len(incumbent) > min_bins else []
    for _ in range(max_steps):
        if not branches or len(incumbent) == min_bins:
            break
        if len(path) == len(branches):
            waste_budget += capacity - sum(path[-1])
            _update_item_counts(item_counts, path.pop(), 1)
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > waste_budget:
            branches.pop()
            continue
        path.append(completion)
        waste_budget -= capacity - sum(completion)
        _update_item_counts(item_counts, completion, -1)
        if not item_counts.any():
            waste_budget -= (len(incumbent) - len(path)) * capacity
            incumbent = _assign_items(path, lengths)
        elif _waste_lower_bound(item_counts) <= waste_budget and not _is_dominated(
            completion, item_counts
        ):
            branches.append(_generate_completions(item_counts))
    return incumbent, not branches or len(incumbent) == min_bins


def _update_item_counts(
    item_counts: np.ndarray, completion: BinCompletion, delta: int
) -> None:
    for length in completion:
        item_counts[length] += delta


def _waste_lower_bound(item_counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space beside items over half a bin that smaller items cannot fill."""
    half = len(item_counts) // 2
    return int(
        (np.arange(half) * (item_counts[::-1][:half] - item_counts[:half]))
        .cumsum()
        .max()
    )


def _generate_completions(item_counts: np.ndarray) -> Iterator[BinCompletion]:
    """Yield the bin completions containing the largest item, by ascending waste and then descending lengths."""
    largest = int(item_counts.nonzero()[0][-1])
    residual = len(item_counts) - 1 - largest
    available_counts = item_counts[: residual + 1].copy()
    if largest <= residual:
        available_counts[largest] -= 1
    if available_counts[residual]:
        yield largest, residual  # An exact fit dominates all other completions.
        return

    sizes = available_counts.nonzero()[0].tolist()
    counts = available_counts[sizes].tolist()
    reachable = [
        1
    ]  # Subset-sum bitsets: bit t of entry n is set if items of the n smallest sizes can sum to t.
    residual_mask = (2 << residual) - 1
    for size, count in zip(sizes, counts):
        sums = reachable[-1]
        for _ in range(min(count, residual // size)):
            sums |= sums << size
        reachable.append(sums & residual_mask)

    def generate_subsets(target: int, n_sizes: int) -> Iterator[BinCompletion]:
        if not target:
            yield ()
            return
        for index in reversed(range(n_sizes)):
            if not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for copies in range(min(counts[index], target // size), 0, -1):
                if reachable[index] >> (target - copies * size) & 1:
                    yield from (
                        (size,) * copies + rest
                        for rest in generate_subsets(target - copies * size, index)
                    )

    for target in range(reachable[-1].bit_length() - 1, -1, -1):
        yield from ((largest, *rest) for rest in generate_subsets(target, len(sizes)))


def _is_dominated(completion: BinCompletion, item_counts: np.ndarray) -> bool:
    """Check whether an unpacked item could be added to the bin or replace a subset of no greater total length.

    Swapping a single item for another of the same length is a no-op and does not count.
    """
    waste = len(item_counts) - 1 - sum(completion)
    subset_sums: set[int] = set()
    multi_item_sums = {0}
    for length in completion[1:]:
        extended_sums = {total + length for total in subset_sums}
        multi_item_sums |= extended_sums
        subset_sums |= extended_sums | {length}
    return any(
        item_counts[total : total + waste + 1].any() for total in multi_item_sums
    ) or any(
        item_counts[length + 1 : length + waste + 1].any()
        for length in set(completion[1:])
    )


def _assign_items(
    completions: Sequence[BinCompletion], lengths: Sequence[int]
) -> list[list[int]]:
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    return [
        [indices_by_length[length].pop() for length in completion]
        for completion in completions
    ]
