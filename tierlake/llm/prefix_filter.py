"""Set similarity join over a bounded number of ordered sets.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008). Each set is sorted by ascending token frequency. Tokens unique to one set in the
corpus would sort first and never match, so they count towards the set's size but aren't stored.
"""

from collections.abc import Iterator

import numpy as np

from tierlake.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, concat_ranges

# Number of sections into which the suffix filter's pivots split the token order.
_SECTIONS = 32


def compute_prefix_lengths(
    sizes: np.ndarray, listed: np.ndarray, percent: int
) -> np.ndarray:
    """Return each set's prefix length in stored tokens, or 0 if no set can be similar to it.

    Any similar set must share at least one token with this prefix.
    """
    min_overlap = -(-percent * sizes // 100)
    return (listed - min_overlap + 1).clip(min=0)


class OrderedSets:
    """Ordered token sets to compare at a Jaccard similarity threshold of ``percent``.

    ``sizes`` holds each set's full size, and ``listed`` its number of entries in ``tokens``.
    """

    def __init__(
        self, sizes: np.ndarray, listed: np.ndarray, tokens: np.ndarray, percent: int
    ) -> None:
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._sizes = sizes
        self._listed = listed
        self._percent = percent
        self._bounds = sizes_to_offsets(listed)
        self._prefixes = compute_prefix_lengths(sizes, listed, percent)
        self._sections = self._ranks * _SECTIONS // len(vocabulary)
        bins = sizes_to_parent_indices(listed) * _SECTIONS + self._sections
        self._per_section = np.bincount(bins, None, len(sizes) * _SECTIONS).reshape(
            -1, _SECTIONS
        )
        self._section_ends = self._bounds[:-1, None] + self._per_section.cumsum(axis=1)
        self._is_marked = np.zeros(len(vocabulary), bool)

    def links(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield probes with the similar indexed sets that precede them, and the overlap sizes."""
        positions = concat_ranges(self._bounds[indexed], self._prefixes[indexed])
        order = np.argsort(self._ranks[positions])
        positions = positions[order]
        set_ids = np.repeat(indexed, self._prefixes[indexed])[order]
        tokens = self._ranks[positions]
        for probe in probes:
            prefix = self._bounds[probe] + np.arange(self._prefixes[probe])
            starts = np.searchsorted(tokens, self._ranks[prefix])
            counts = np.searchsorted(tokens, self._ranks[prefix], "right") - starts
            postings = concat_ranges(starts, counts)
            # Deduplicate candidate pairs by keeping only their first shared token.
            first_match = np.full(len(self._sizes), len(postings))
            np.minimum.at(first_match, set_ids[postings], np.arange(len(postings)))
            candidates = np.flatnonzero(first_match[:probe] < len(postings))
            if len(candidates):
                hits = first_match[candidates]
                probe_pos = np.repeat(prefix, counts)[hits]
                candidate_pos = positions[postings[hits]]
                yield probe, *self._similar(probe, candidates, probe_pos, candidate_pos)

    def _similar(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter and verify candidates, given the positions of each pair's first shared token."""
        size = self._sizes[probe]
        sizes = self._sizes[candidates]
        min_overlap = -(-self._percent * (size + sizes) // (100 + self._percent))
        suffix_lengths = self._bounds[candidates + 1] - candidate_pos
        length_mask = 100 * np.minimum(size, sizes) >= self._percent * np.maximum(
            size, sizes
        )
        position_mask = (
            np.minimum(self._bounds[probe + 1] - probe_pos, suffix_lengths)
            >= min_overlap
        )
        remaining = np.flatnonzero(length_mask & position_mask)
        max_overlap = self._suffix_bound(
            probe, candidates[remaining], probe_pos[remaining], candidate_pos[remaining]
        )
        remaining = remaining[max_overlap >= min_overlap[remaining]]
        overlaps = self._overlaps(
            probe, candidate_pos[remaining], suffix_lengths[remaining]
        )
        is_similar = overlaps >= min_overlap[remaining]
        return candidates[remaining][is_similar], overlaps[is_similar]

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap by summing each section's smaller token count."""
        section = self._sections[probe_pos]
        first_bound = np.minimum(
            self._section_ends[probe, section] - probe_pos,
            self._section_ends[candidates, section] - candidate_pos,
        )
        min_counts = np.minimum(self._per_section[probe], self._per_section[candidates])
        return first_bound + min_counts.sum(
            axis=1, where=np.arange(_SECTIONS) > section[:, None]
        )

    def _overlaps(
        self, probe: int, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        probe_ranks = self._ranks[self._bounds[probe] : self._bounds[probe + 1]]
        self._is_marked[probe_ranks] = True
        is_shared = self._is_marked[self._ranks[concat_ranges(starts, lengths)]]
        self._is_marked[probe_ranks] = False
        return np.add.reduceat(
            is_shared, sizes_to_offsets(lengths)[:-1], dtype=np.int64
        )
