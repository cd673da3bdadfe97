"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of the same size until it runs out of
space. A run of equal-sized items can therefore be placed in one step, with the same result as
placing them individually. The cost scales with the number of distinct sizes and bins, not items.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# (size, item count) pairs in descending order of size. Sizes must be positive.
Histogram = Sequence[Sequence[int]]

# Tolerance of the capacity search: total slack across all bins, as a fraction of one bin.
_SLACK_FRACTION = 0.001


@dataclass
class Packing:
    """Run-length encoded bin assignments: the run starting at item `firsts[i]` goes to `bins[i]`.

    Items are indexed from 0 in descending order of size.
    """

    capacity: int
    bin_count: int = 0
    firsts: list[int] = field(default_factory=list)
    bins: list[int] = field(default_factory=list)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the fullest bin that fits it, opening a new bin if none does.

    Ties go to the lowest bin index. An item larger than the capacity gets its own bin.
    """
    packing = Packing(capacity)
    tree = None
    item_offset = 0
    for size, count in histogram:
        while count:
            best_fit, tree = _pop_ceiling(tree, (size, 0))
            free_space, bin_index = best_fit or (capacity, packing.bin_count)
            run_length = min(count, max(free_space // size, 1))
            tree = _insert(tree, (free_space - run_length * size, bin_index))
            if packing.bins[-1:] != [bin_index]:
                packing.firsts.append(item_offset)
                packing.bins.append(bin_index)
            packing.bin_count = max(packing.bin_count, bin_index + 1)
            item_offset = item_offset + run_length
            count = count - run_length
    return packing


def pack_evenly(histogram: Histogram, bin_count: int) -> Packing:
    """Search for the smallest capacity that needs at most `bin_count` bins and return its packing."""
    lower_bound = _compute_target_bin_load(histogram, bin_count) - 1
    step = tolerance = max(1, int(lower_bound * _SLACK_FRACTION / bin_count))
    while (
        best := best_fit_decreasing(histogram, lower_bound + step)
    ).bin_count > bin_count:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        candidate = best_fit_decreasing(histogram, lower_bound + step)
        if candidate.bin_count <= bin_count:
            best = candidate
        else:
            lower_bound += step
    return best


def _compute_target_bin_load(histogram: Histogram, bin_count: int) -> int:
    """Return the mean load of the bins left after each item above that mean gets its own bin."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size <= total // bin_count:
            break
        total = total - size * count
        bin_count = bin_count - count
    return max(1, -(-total // bin_count))


# (free space, bin index)
_Key = tuple[int, int]


class _Tree(NamedTuple):
    """An AVL tree of bins. None represents an empty tree."""

    left: "_Tree | None"
    key: _Key
    right: "_Tree | None"
    height: int


def _insert(tree: _Tree | None, key: _Key) -> _Tree:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(tree: _Tree | None, min_key: _Key) -> tuple[_Key | None, _Tree | None]:
    """Return the smallest key >= `min_key` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        ceiling_key, right = _pop_ceiling(tree.right, min_key)
        return ceiling_key, _rebalance(tree.left, tree.key, right)
    ceiling_key, left = _pop_ceiling(tree.left, min_key)
    if ceiling_key:
        return ceiling_key, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, min_key)
    return tree.key, _rebalance(left, successor, right) if successor else left


def _rebalance(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Tree | None, key: _Key, right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0
