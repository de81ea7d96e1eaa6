"""One shard of an n-gram trie, with each level stored as Elias-Fano sequences.

Each level holds monotone pointers to its nodes' children. Sibling labels are sorted and offset by
the last preceding value, which makes the whole level monotone. A child is looked up with a
successor search relative to its context (Pibiri and Venturini, "Efficient data structures for
massive n-gram datasets", 2017).

Roots store exact counts. Deeper nodes store their discounted conditional probability, and contexts
store their backoff weight; both are quantised on a logarithmic scale.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tierlake.llm.arrays import sizes_to_offsets, find_run_starts
from tierlake.llm.elias_fano import EliasFano, encode, pack_bits, unpack_bits
from tierlake.llm.ngram_counts import NO_LABEL

# Absolute discount, subtracted from each n-gram count and reassigned to the lower-order context.
DISCOUNT = 0.75

# Probabilities are 12-bit codes with this many steps per power of ten. The last code represents 0.
STEPS_PER_DECADE = 256
_CODE_BITS, _LABEL_BITS = 12, 32
_CERTAIN, _IMPOSSIBLE = 0, 2**_CODE_BITS - 1
PROBABILITY_OF_CODE = np.append(0.1 ** (np.arange(_IMPOSSIBLE) / STEPS_PER_DECADE), 0.0)


class Walks(NamedTuple):
    """Lookup results for a batch of paths: the root count and two codes per subsequent step.

    ``backoffs[i]`` encodes the backoff weight of the context at step ``i``, and ``shares[i]`` the
    discounted probability of the node it reaches. Nodes missing from the trie have count 0,
    probability 0 and backoff weight 1.
    """

    counts: np.ndarray
    backoffs: np.ndarray
    shares: np.ndarray

    @classmethod
    def nowhere(cls, n_paths: int, n_steps: int) -> "Walks":
        codes = (
            np.full((n_steps, n_paths), code, np.uint16)
            for code in (_CERTAIN, _IMPOSSIBLE)
        )
        return cls(np.zeros(n_paths, np.int64), *codes)


def build_trie(path: Sequence[np.ndarray], counts: np.ndarray) -> dict[str, np.ndarray]:
    """Smooth and encode every n-gram prefix of the given paths, which must be distinct and sorted.

    A root's children may span several shards, so each root must also be supplied as an unlabelled
    path with its total count. The root backoff computed here covers only this shard's children.
    """
    roots, *labels = path
    contexts = find_run_starts(roots)
    context_counts = counts[contexts]
    arrays = encode("keys0", roots[contexts]) | encode(
        "counts", sizes_to_offsets(context_counts)
    )
    for depth, column in enumerate(labels, start=1):
        starts = find_run_starts(*path[: depth + 1])
        is_child = column[starts] != NO_LABEL
        children = starts[is_child]
        child_counts = np.add.reduceat(counts, starts)[is_child]
        values = column[children] + 1
        pointers = np.append(np.searchsorted(children, contexts), len(values))
        gaps = np.diff(values, prepend=0)
        first_children = pointers[pointers < len(values)]
        gaps[first_children] = values[first_children]
        arrays |= encode(f"pointers{depth}", pointers) | encode(
            f"keys{depth}", sizes_to_offsets(gaps)
        )

        n_successors = np.diff(pointers)
        probabilities = (child_counts - DISCOUNT) / np.repeat(
            context_counts, n_successors
        )
        arrays[f"backoffs{depth}"] = pack_bits(
            compute_backoff_codes(n_successors, context_counts), _CODE_BITS
        )
        arrays[f"shares{depth}"] = pack_bits(_quantise(probabilities), _CODE_BITS)
        contexts, context_counts = children, child_counts
    return arrays


def compute_backoff_codes(n_successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each context's quantised backoff weight, given its number of distinct successors."""
    return _quantise(
        np.where(n_successors > 0, DISCOUNT * n_successors / counts.clip(min=1), 1.0)
    )


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(-np.log10(probabilities) * STEPS_PER_DECADE)
    return codes.clip(_CERTAIN, _IMPOSSIBLE - 1).astype(np.uint16)


class Trie:
    """A read-only view over the arrays returned by :func:`build_trie`."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays

    def walk(self, roots: np.ndarray, *labels: np.ndarray) -> Walks:
        """Traverse the longest matching prefix of each path, searching shared prefixes once."""
        walks = Walks.nowhere(len(roots), len(labels))
        unique_roots, inverse = np.unique(roots, return_inverse=True)
        nodes, exists = EliasFano(self._arrays, "keys0").successors(unique_roots)
        paths, nodes, inverse = _drop_missing_nodes(
            np.arange(len(roots)), nodes, inverse, exists
        )
        cumulative_counts = EliasFano(self._arrays, "counts")
        walks.counts[paths] = (cumulative_counts[nodes + 1] - cumulative_counts[nodes])[
            inverse
        ]

        for depth, column in enumerate(labels, start=1):
            walks.backoffs[depth - 1, paths] = self._codes(f"backoffs{depth}", nodes)[
                inverse
            ]
            pointers = EliasFano(self._arrays, f"pointers{depth}")
            keys = EliasFano(self._arrays, f"keys{depth}")
            bases = keys[pointers[nodes]]
            last_children = pointers[nodes + 1]
            edges, inverse = np.unique(
                inverse << _LABEL_BITS | column[paths], return_inverse=True
            )
            parents = edges >> _LABEL_BITS
            edge_labels = edges & (1 << _LABEL_BITS) - 1
            positions, is_equal = keys.successors(bases[parents] + edge_labels + 1)
            exists = is_equal & (positions <= last_children[parents])
            paths, nodes, inverse = _drop_missing_nodes(
                paths, positions - 1, inverse, exists
            )
            walks.shares[depth - 1, paths] = self._codes(f"shares{depth}", nodes)[
                inverse
            ]
        return walks

    def _codes(self, name: str, nodes: np.ndarray) -> np.ndarray:
        return unpack_bits(self._arrays[name], _CODE_BITS, nodes)


def _drop_missing_nodes(
    paths: np.ndarray, nodes: np.ndarray, inverse: np.ndarray, exists: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop missing nodes and their paths. ``inverse`` maps each path to its index in ``nodes``."""
    path_exists = exists[inverse]
    return (
        paths[path_exists],
        nodes[exists],
        (exists.cumsum() - 1)[inverse[path_exists]],
    )
