"""Bin completion (Korf, 2002): bin packing search for one chunk of items within a task.

A bin is represented as a list of item lengths in descending order. A *completion* is a candidate
bin that contains the longest unpacked item.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

Bin = list[int]

# Completions with waste can be very numerous, so they are ranked in batches of this many steps.
STEPS_PER_RANKING = 200


def pack(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack positive ``lengths`` into the fewest bins found within ``max_steps`` search steps.

    The result is never worse than best-fit decreasing, and is optimal if the search completes.
    """
    return _BinCompletionSearch(lengths, capacity, max_steps).improve(
        best_fit_decreasing(lengths, capacity)
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residuals: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(residuals, length)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals.pop(idx)
            target_bin = bins_by_residual[residual].pop()
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        bisect.insort(residuals, residual - length)
    return bins


def waste_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on wasted capacity.

    Each item longer than half a bin needs its own bin. The bound is the residual capacity of those
    bins that the shorter items could not fill even if they were divisible.
    """
    residuals = sorted(capacity - length for length in lengths if 2 * length > capacity)
    short_items = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = available = 0
    for residual in residuals:
        while short_items and short_items[-1] <= residual:
            available += short_items.pop()
        waste += max(residual - available, 0)
        available = max(available - residual, 0)
    return waste


class _BinCompletionSearch:
    """Depth-first branch and bound. Each level completes a bin for the longest unpacked item."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(lengths)
        self.least_waste = waste_lower_bound(lengths, capacity)
        self.counts = Counter(lengths)
        self.free = sorted(self.counts)

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        """Return the best packing found, or ``incumbent`` if none uses fewer bins."""
        path: list[Bin] = []
        deepest_path: list[Bin] = []
        branches: list[Iterator[Bin]] = []
        waste = 0
        while self.steps_left > 0:
            # A packing with one bin fewer wastes exactly this much.
            max_waste = (len(incumbent) - 1) * self.capacity - self.total
            if max_waste < self.least_waste:
                break
            if len(branches) == len(path):
                branches.append(self._fillings(max_waste - waste))
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
                if not path:
                    break
                waste -= self.capacity - sum(path[-1])
                self._put_back(path.pop())
            elif waste + self.capacity - sum(completion) <= max_waste:
                waste += self.capacity - sum(completion)
                path.append(completion)
                self._take(completion)
                if len(path) > len(deepest_path):
                    deepest_path = list(path)
                if not self.free:
                    incumbent = list(path)
        # In case the step budget ran out, also try finishing the deepest path with best fit.
        unpacked = Counter(chain(*incumbent)) - Counter(chain(*deepest_path))
        fallback = deepest_path + best_fit_decreasing(
            list(unpacked.elements()), self.capacity
        )
        return min(incumbent, fallback, key=len)

    def _fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions within ``max_waste``, least waste first in each batch."""
        if not self.free:
            return
        pending: list[Bin] = []
        for step, (completion, waste) in enumerate(self._subsets(), 1):
            if waste <= max_waste and not self._dominated(completion, waste):
                if waste:
                    pending.append(list(completion))
                else:
                    yield list(completion)
            if step % STEPS_PER_RANKING == 0:
                yield from sorted(pending, key=sum, reverse=True)
                pending = []
        yield from sorted(pending, key=sum, reverse=True)

    def _subsets(self) -> Iterator[tuple[Bin, int]]:
        """Yield each completion, extended until no shorter item fits, and its residual capacity."""
        completion = [self.free[-1]]
        residual = self.capacity - completion[0]
        limit = completion[0]
        while self.steps_left > 0:
            self.steps_left -= 1
            while length := self._longest_spare(min(residual, limit), completion):
                completion.append(length)
                residual, limit = residual - length, length
            yield completion, residual
            if len(completion) == 1:
                return
            length = completion.pop()
            residual, limit = residual + length, length - 1

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unused item fits, or can replace added items with no more waste."""
        if self._longest_spare(waste, completion):
            return True
        lengths: set[int] = set()
        subset_sums: set[int] = set()
        for length in completion[1:]:
            subset_sums |= {length + other for other in lengths | subset_sums}
            lengths.add(length)
        self.steps_left -= len(subset_sums)
        return any(
            self._longest_spare(item + waste, completion) > item for item in lengths
        ) or any(
            self._longest_spare(total + waste, completion) >= total
            for total in subset_sums
        )

    def _longest_spare(self, limit: int, completion: Bin) -> int:
        """Return the longest unpacked item up to ``limit`` not used by ``completion``, or 0."""
        for idx in range(bisect.bisect_right(self.free, limit) - 1, -1, -1):
            length = self.free[idx]
            if self.counts[length] > completion.count(length):
                return length
        return 0

    def _take(self, completion: Bin) -> None:
        for length in completion:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.free[bisect.bisect_left(self.free, length)]

    def _put_back(self, completion: Bin) -> None:
        for length in completion:
            if not self.counts[length]:
                bisect.insort(self.free, length)
            self.counts[length] += 1
