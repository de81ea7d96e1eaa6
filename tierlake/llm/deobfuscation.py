"""Restore text obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each glyph or gap in a suspicious span has a few
candidate decodings, each with a cost: keep it, replace it with a similar letter, or delete it.
Viterbi decoding finds the lattice path that minimizes channel cost plus the cost under a character
n-gram model of the corpus. Text outside these spans has only one decoding and needs no search.
Every gap between two words is scored by the model, and the words form one span if the gap may have
been inserted into a single word.
"""

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.disguises import (
    LOOKALIKES,
    SEPARATOR_CHARS,
    UNEVEN_GAP_COST,
    WORD_GAP_COST,
    find_anchors,
    build_lattice,
    find_span_around_anchor,
)
from tierlake.llm.documents import Batches, map_text_blocks
from tierlake.llm.words import concat_text_bytes

# A doubled letter is suspicious if its model cost exceeds this many nats.
UNUSUAL_DOUBLE_LETTER_COST = 7.0
# The training corpus also contains obfuscated text, so down-weight n-grams that look obfuscated.
SUSPECT_NGRAM_WEIGHT = 0.01

# Model vocabulary: a word boundary, the 26 letters, any digit and any non-ASCII character.
_BORDER, _DIGIT, _FOREIGN = 0, 27, 28
_SYMBOL_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
# Cost of the symbols immediately after a gap under a uniform distribution.
_UNIFORM_CONTEXT_COST = (_ORDER - 1) * np.log(_NUM_SYMBOLS)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _encode_symbol(byte: int) -> int:
    character = chr(byte).lower()
    if byte >= 0x80:
        return _FOREIGN
    return _DIGIT if character.isdigit() else string.ascii_lowercase.find(character) + 1


_BYTE_TO_SYMBOL = bytes(map(_encode_symbol, range(256)))
_LETTERS = string.ascii_lowercase.encode()
_SEPARATOR_BYTES = SEPARATOR_CHARS.encode()
_IS_SEPARATOR = bytes(byte in _SEPARATOR_BYTES for byte in range(256))
_IS_LETTER = bytes(byte in _LETTERS for byte in range(256))
# Like _BYTE_TO_SYMBOL, but maps each lookalike to its first candidate letter.
_BYTE_TO_NORMALIZED_SYMBOL = bytes(
    _encode_symbol(ord(LOOKALIKES.get(char, char)[0])) for char in map(chr, range(256))
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model and return its negative log probabilities.

    The table has a fixed size of 4 MB. An empty corpus gives a uniform distribution.
    """
    ngram_counts = (
        map_text_blocks(docs.select("text"), _count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_NUM_SYMBOLS,) * _ORDER)
    counts.flat[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    costs = -np.log(
        _smooth_witten_bell(
            _truncate_context_at_word_boundary(counts) * _compute_ngram_weights()
        )
    )
    # Any number of characters between two words counts as a single boundary.
    costs[(_BORDER,) * _ORDER] = 0
    return costs.astype(np.float32).ravel()


def _count_ngrams(blocks: Batches) -> Batches:
    counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
    for block in blocks:
        data = b" " * (_ORDER - 1) + concat_text_bytes(block["text"], b" ")[0]
        symbols = np.frombuffer(
            data.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
        )
        ngrams = np.zeros(len(symbols) - _ORDER + 1, np.int32)
        for offset in range(_ORDER):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[offset : offset + len(ngrams)]
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def _truncate_context_at_word_boundary(counts: np.ndarray) -> np.ndarray:
    """Drop the context before a word boundary so that spans can be decoded independently."""
    first, second, third, symbol = np.indices(counts.shape, sparse=True)
    second = second * (third != _BORDER)
    truncated = np.zeros_like(counts)
    np.add.at(truncated, (first * (second != _BORDER), second, third, symbol), counts)
    truncated[(_BORDER,) * _ORDER] = 0
    return truncated


def _compute_ngram_weights() -> np.ndarray:
    """Return n-gram weights that discount adjacent digit-letter pairs and tripled letters."""
    _, second, third, symbol = np.indices((_NUM_SYMBOLS,) * _ORDER, sparse=True)
    is_letter = np.isin(
        np.arange(_NUM_SYMBOLS), list(_LETTERS.translate(_BYTE_TO_SYMBOL))
    )
    is_mixed = (
        is_letter[third] & (symbol == _DIGIT) | (third == _DIGIT) & is_letter[symbol]
    )
    is_tripled = is_letter[symbol] & (second == symbol) & (third == symbol)
    return np.where(is_mixed | is_tripled, SUSPECT_NGRAM_WEIGHT, 1.0)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    backoff_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    num_types = (counts > 0).sum(axis=-1, keepdims=True).clip(min=1)
    return (counts + num_types * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


def _find_separator_runs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of separators."""
    is_separator = np.frombuffer(data.translate(_IS_SEPARATOR), bool)
    edges = np.flatnonzero(np.diff(is_separator, prepend=False, append=False))
    return edges[0::2], edges[1::2]


class Deobfuscator:
    """Decodes text with a model from :func:`fit_character_model`. Use one instance per task."""

    def __init__(self, costs: np.ndarray, remembered: int = 100_000) -> None:
        self._costs = memoryview(costs)
        self._recall = lru_cache(remembered)(self.decode)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and deobfuscate each text. Nulls become empty strings."""
        concatenated, offsets = concat_text_bytes(texts, b"\n")
        data = concatenated.lower()
        gaps = self._doubtful_gaps(data)
        anchors = np.sort(
            np.concatenate([find_anchors(data), self._odd_doubles(data), gaps - 1])
        )
        ambiguous_gaps = set(gaps.tolist())
        anchors_by_text = np.split(anchors, np.searchsorted(anchors, offsets[1:-1]))
        restored = [
            b"".join(
                self._pieces(
                    data, start, end - 1, text_anchors.tolist(), ambiguous_gaps
                )
            )
            for start, end, text_anchors in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), anchors_by_text
            )
        ]
        return pa.array(restored, pa.binary()).view(pa.string())

    def _odd_doubles(self, data: bytes) -> np.ndarray:
        """Return the positions of doubled letters that are very unlikely under the model."""
        symbols = np.frombuffer(
            (b" " * (_ORDER - 1) + data).translate(_BYTE_TO_SYMBOL), np.uint8
        )
        current = symbols[_ORDER - 1 :]
        previous = symbols[_ORDER - 2 : -1]
        positions = np.flatnonzero(
            (current == previous) & (current != _BORDER) & (current < _DIGIT)
        )
        ngrams = np.zeros(len(positions), np.int64)
        for symbol in (symbols[positions + offset] for offset in range(_ORDER)):
            ngrams = (ngrams << _SYMBOL_BITS | symbol) * (symbol != _BORDER)
        return positions[np.asarray(self._costs)[ngrams] > UNUSUAL_DOUBLE_LETTER_COST]

    def _doubtful_gaps(self, data: bytes) -> np.ndarray:
        """Return the start offsets of gaps, of any width, whose deletion may lower the total cost.

        The model uses three symbols on each side of a gap. Other gaps within that context may be
        kept or deleted, so every combination is evaluated.
        """
        padding = b"\n" * _ORDER
        characters = padding + data.translate(None, _CONTINUATION_BYTES) + padding
        symbols = np.frombuffer(
            characters.translate(_BYTE_TO_NORMALIZED_SYMBOL, _SEPARATOR_BYTES), np.uint8
        )
        is_letter = np.frombuffer(
            characters.translate(_IS_LETTER, _SEPARATOR_BYTES), bool
        )
        starts, ends = _find_separator_runs(characters)
        gap_positions = ends - (ends - starts).cumsum()
        follows_gap = np.zeros(len(symbols), bool)
        is_boundary = symbols == _BORDER
        follows_gap[gap_positions] = True

        # The model can't distinguish between digits or between non-ASCII characters, so scoring a
        # gap requires a nearby letter and an ASCII glyph on each side.
        is_scorable = np.any(
            [is_letter[gap_positions + offset] for offset in range(-2, 2)], axis=0
        )
        for offsets in (range(-1, -_ORDER, -1), range(_ORDER - 1)):
            nearest = np.full(len(gap_positions), _FOREIGN, np.uint8)
            for offset in offsets:
                nearest = np.where(
                    nearest == _FOREIGN, symbols[gap_positions + offset], nearest
                )
            is_scorable &= (nearest != _FOREIGN) & (nearest != _BORDER)
        gap_indices = np.flatnonzero(is_scorable)
        gap_positions = gap_positions[gap_indices]
        is_uneven = follows_gap[gap_positions - 1] | is_boundary[gap_positions - 2]
        is_uneven &= follows_gap[gap_positions + 1] | is_boundary[gap_positions + 1]
        deletion_costs = np.where(is_uneven, UNEVEN_GAP_COST, WORD_GAP_COST)

        left_masks, right_masks = (
            [
                *(follows_gap[gap_positions + side * n] for n in range(1, _ORDER - 1)),
                np.ones(len(gap_positions), bool),
            ]
            for side in (-1, 1)
        )
        is_ambiguous = np.zeros(len(gap_positions), bool)
        for (left_len, left_mask), (right_len, right_mask) in product(
            enumerate(left_masks, 1), enumerate(right_masks, 1)
        ):
            selected = np.flatnonzero(left_mask & right_mask)
            savings = self._savings(
                symbols, gap_positions[selected], left_len, right_len
            )
            is_ambiguous[selected[savings > deletion_costs[selected]]] = True
        return _find_separator_runs(data)[0][gap_indices[is_ambiguous]]

    def _savings(
        self,
        symbols: np.ndarray,
        gap_positions: np.ndarray,
        left_len: int,
        right_len: int,
    ) -> np.ndarray:
        """Return the model cost saved by merging the symbols around each gap into one word.

        The word has ``left_len`` symbols before the gap and ``right_len`` after it. The result is
        zero where the merged word is no more likely than uniformly random symbols.
        """
        costs, merged_ngrams = np.asarray(self._costs), np.zeros(
            len(gap_positions), np.int32
        )
        for symbol in (
            symbols[gap_positions + offset] for offset in range(-left_len, 0)
        ):
            merged_ngrams = (merged_ngrams << _SYMBOL_BITS | symbol) * (
                symbol != _BORDER
            )
        split_costs, split_ngrams = costs.take(
            merged_ngrams << _SYMBOL_BITS
        ), np.zeros_like(merged_ngrams)
        merged_costs, in_word = np.zeros_like(split_costs), np.ones(
            len(gap_positions), bool
        )
        for offset in range(_ORDER - 1):
            symbol = symbols[gap_positions + offset] * (in_word & (offset < right_len))
            merged_ngrams, split_ngrams = (
                context << _SYMBOL_BITS | symbol
                for context in (merged_ngrams, split_ngrams)
            )
            merged_costs += costs.take(merged_ngrams)
            split_costs += costs.take(split_ngrams)
            in_word = symbol != _BORDER
            merged_ngrams, split_ngrams = (
                (ngram & _NUM_CONTEXTS - 1) * in_word
                for ngram in (merged_ngrams, split_ngrams)
            )
        return (split_costs - merged_costs) * (merged_costs < _UNIFORM_CONTEXT_COST)

    def _pieces(
        self,
        data: bytes,
        cursor: int,
        end: int,
        anchors: list[int],
        ambiguous_gaps: set[int],
    ) -> Iterator[bytes]:
        for anchor in anchors:
            if anchor < cursor:
                continue
            start, stop = find_span_around_anchor(data, anchor, cursor, ambiguous_gaps)
            # An isolated glyph, such as a digit, has too little context to decode.
            if len(span := data[start:stop]) > 1:
                yield data[cursor:start]
                yield self._recall(span) if len(span) <= 32 else self.decode(span)
                cursor = stop
        yield data[cursor:end]

    def decode(self, span: bytes) -> bytes:
        """Return the lowest-cost decoding of a lowercase span delimited by word boundaries."""
        # Each Viterbi state is a model context, mapped to its minimum cost and a backpointer chain.
        paths = {_BORDER: (0.0, None)}
        for arcs in build_lattice(span):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for output, channel_cost in arcs:
                    next_context, model_cost = self.step(context, output)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (output, backpointer)
            paths = next_paths
        best_context = min(
            paths, key=lambda context: paths[context][0] + self.step(context, b" ")[1]
        )
        outputs, backpointer = [], paths[best_context][1]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return b"".join(reversed(outputs))

    def step(self, context: int, output: bytes) -> tuple[int, float]:
        """Advance the model over ``output`` and return the new context and the cost incurred."""
        cost = 0.0
        for symbol in output.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES):
            ngram = context << _SYMBOL_BITS | symbol
            context = ngram % _NUM_CONTEXTS if symbol != _BORDER else _BORDER
            cost += self._costs[ngram]
        return context, cost
