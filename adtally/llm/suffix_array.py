"""Build an enhanced suffix array for one task's block of passages and find its maximal repeats.

Suffixes that share a prefix form an LCP (longest common prefix) interval, and these intervals nest
into a tree (Abouelhoda, Kurtz and Ohlebusch, 2004), which is traversed bottom-up with a stack. An
interval's prefix is always right-maximal. If its suffixes are not all preceded by the same symbol
(the interval is left-diverse), the prefix is also left-maximal: it is a maximal repeat, and the
interval lists all its occurrences.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Two ranks and a position are packed into one 63-bit sort key.
FIELD_BITS = 21
MAX_SYMBOLS = 2**FIELD_BITS

# (length, start, end): a repeat's length and the half-open range of suffixes that start with it.
Repeat = tuple[int, int, int]


def build_enhanced_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which compares each suffix with the next one.

    Uses prefix doubling. ``symbols`` must be below :data:`MAX_SYMBOLS` and end in a unique sentinel.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block of {size} symbols is too large to index")
    positions = np.arange(size)
    prefix_ranks = [symbols.astype(np.int32)]
    while True:
        ranks = prefix_ranks[-1].astype(np.int64)
        span = 1 << (len(prefix_ranks) - 1)
        keys = ranks << FIELD_BITS
        keys[:-span] |= ranks[span:]
        keys <<= FIELD_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (MAX_SYMBOLS - 1)
        keys >>= FIELD_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return suffix_array, _compute_lcp_array(suffix_array, prefix_ranks)
        next_ranks = np.zeros(size, np.int32)
        next_ranks[suffix_array[1:]] = np.cumsum(is_new_rank, dtype=np.int32)
        prefix_ranks.append(next_ranks)


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, list[Repeat]]:
    """Find maximal repeats of at least ``min_length`` symbols, in post-order of the interval tree.

    Returns the suffix start positions and the repeats, whose ranges index into those positions.
    """
    suffix_array, lcp = build_enhanced_suffix_array(symbols)
    lcp[lcp < min_length] = 0
    prev_symbols = symbols[suffix_array - 1]
    left_differs = (prev_symbols != np.roll(prev_symbols, -1)) & (lcp > 0)
    # Left-diversity propagates to parent intervals, so skip trees whose preceding symbols all match.
    tree_ids = np.cumsum(np.roll(lcp == 0, 1))
    is_left_diverse = np.zeros(len(suffix_array) + 1, bool)
    is_left_diverse[tree_ids[left_differs]] = True
    mask = is_left_diverse[tree_ids]
    return suffix_array[mask], list(
        _scan_lcp_intervals(lcp[mask].tolist(), left_differs[mask].tolist())
    )


def find_later_occurrences(
    repeats: Iterable[Repeat], owners: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield (rank, length) for each suffix's longest leading repeat that a lower owner ID also has.

    Runs in linear time regardless of nesting depth, because each repeat propagates only the
    occurrences with its lowest owner ID to its parent interval.
    """
    stack: list[tuple[int, int, int, list[int]]] = []
    for length, start, end in repeats:
        children, cursor = [], end
        while cursor > start:
            if stack and stack[-1][1] == cursor:
                cursor, _, owner, ranks = stack.pop()
            else:
                cursor -= 1
                owner, ranks = owners[cursor], [cursor]
            children.append((owner, -len(ranks), ranks))
        min_owner, _, min_owner_ranks = min(children)
        for owner, _, ranks in children:
            if owner > min_owner:
                yield from ((rank, length) for rank in ranks)
            elif ranks is not min_owner_ranks:
                min_owner_ranks += ranks
        stack.append((start, end, min_owner, min_owner_ranks))


def _compute_lcp_array(
    suffix_array: np.ndarray, prefix_ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes by binary lifting over the prefix-doubling ranks."""
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, ranks in reversed(list(enumerate(prefix_ranks))):
        step = (ranks[left] == ranks[right]).astype(np.int64) << level
        left += step
        right += step
    return np.append(left - suffix_array[:-1], 0)


def _scan_lcp_intervals(lcp: list[int], left_differs: list[bool]) -> Iterator[Repeat]:
    open_intervals, last_diff_rank = [(0, 0)], -1
    for rank, lcp_length in enumerate(lcp):
        start = rank
        while open_intervals[-1][0] > lcp_length:
            length, start = open_intervals.pop()
            if last_diff_rank >= start:
                yield length, start, rank + 1
        if open_intervals[-1][0] < lcp_length:
            open_intervals.append((lcp_length, start))
        if left_differs[rank]:
            last_diff_rank = rank
