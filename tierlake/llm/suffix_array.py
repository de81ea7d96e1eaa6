"""A generalised suffix array over word hashes, with vectorised search for multiple patterns."""

import numpy as np

from tierlake.llm.arrays import sizes_to_offsets, find_run_starts
from tierlake.llm.words import Words

# Sentinel that terminates each text. It never matches any token, including itself.
END_TOKEN = 0

_COMPARISON_BATCH_SIZE = 1 << 21


class Sequences:
    """Texts concatenated into one ``tokens`` array, each terminated by :data:`END_TOKEN`."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        self.tokens, self.counts = tokens, counts
        self.starts = sizes_to_offsets(counts + 1)[:-1]

    @classmethod
    def of(cls, words: Words) -> "Sequences":
        return cls(
            np.insert(words.hashes() | np.uint64(1), words.bounds[1:], END_TOKEN),
            words.counts,
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``tokens`` to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


class SuffixArray:
    """A suffix array in which ``order`` holds the positions in ``tokens``, sorted by suffix.

    A pattern is given as a start position in another token array. Both suffixes and patterns
    extend to the end of their own text.
    """

    def __init__(self, tokens: np.ndarray, order: np.ndarray | None = None) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens) if order is None else order

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and one match position."""
        ranks, low_lcp, high_lcp = self._bisect(
            patterns, starts, np.full(len(starts), len(patterns))
        )
        best_ranks = np.where(low_lcp > high_lcp, ranks - 1, ranks).clip(
            0, len(self.order) - 1
        )
        return np.maximum(low_lcp, high_lcp), self.order[best_ranks]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` that matches the first ``lengths`` tokens of each pattern."""
        lower_bounds = self._bisect(patterns, starts, lengths)[0]
        return (
            lower_bounds,
            self._bisect(patterns, starts, lengths, past_equals=True)[0],
        )

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equals: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's rank and longest common prefix (LCP) lengths with both neighbours."""
        low, low_lcp, high_lcp = (np.zeros(len(starts), np.int64) for _ in range(3))
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_pos = self.order[middle]
            pattern_pos = starts[active]
            # A prefix shared with both bounds is also shared with the midpoint, so skip comparing it.
            min_lcp = np.minimum(low_lcp[active], high_lcp[active])
            lcp = _compute_common_prefix_lengths(
                self.tokens, suffix_pos, patterns, pattern_pos, min_lcp, lengths[active]
            )
            is_below = np.where(
                lcp == lengths[active],
                past_equals,
                self.tokens[suffix_pos + lcp] < patterns[pattern_pos + lcp],
            )
            go_right = active[is_below]
            go_left = active[~is_below]
            low[go_right], low_lcp[go_right] = middle[is_below] + 1, lcp[is_below]
            high[go_left], high_lcp[go_left] = middle[~is_below], lcp[~is_below]
        return low, low_lcp, high_lcp


def _compute_common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    min_lcp: np.ndarray,
    max_lcp: np.ndarray,
) -> np.ndarray:
    """Compute each pair's common prefix length by comparing chunks of increasing width."""
    lcp = min_lcp.copy()
    active = np.arange(len(min_lcp))
    width = 1
    while len(active):
        offsets = lcp[active, None] + np.arange(width)
        left_chunk = left.take(left_starts[active, None] + offsets, mode="clip")
        right_chunk = right.take(right_starts[active, None] + offsets, mode="clip")
        num_matched = np.logical_and.accumulate(
            (left_chunk == right_chunk) & (left_chunk != END_TOKEN), axis=1
        ).sum(axis=1)
        lcp[active] += num_matched
        active = active[(num_matched == width) & (lcp[active] < max_lcp[active])]
        width = max(1, min(4 * width, _COMPARISON_BATCH_SIZE // max(len(active), 1)))
    return np.minimum(lcp, max_lcp)


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    ranks = np.empty(num_tokens, np.int64)
    unsorted_slots = np.arange(num_tokens)
    keys = tokens
    depth = 1
    while len(unsorted_slots):
        key_order = np.argsort(keys)
        positions = order[unsorted_slots][key_order]
        keys = keys[key_order]
        # End tokens never tie, so comparisons never cross a text boundary.
        group_starts = find_run_starts(
            keys, np.where(tokens[positions] == END_TOKEN, positions, -1)
        )
        group_sizes = np.diff(group_starts, append=len(unsorted_slots))
        order[unsorted_slots] = positions
        ranks[positions] = np.repeat(unsorted_slots[group_starts], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        unsorted_slots = unsorted_slots[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * num_tokens + ranks[positions + depth]
        depth = 2 * depth
    return order
