"""Noisy channel model: obfuscation rules, span detection and candidate decodings.

Texts are UTF-8 bytes with ASCII letters lowercased. A glyph is a letter or any substitute for one,
and a gap is a run of separators between glyphs. A span of glyphs and gaps is decoded as a unit. It
has one or more pieces, each a plain, split or evenly spaced word, separated by ambiguous gaps.
"""

import re
import string
from collections.abc import Container, Iterable, Iterator

import numpy as np

# Leetspeak digits and symbols, mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "li",
    "*": "aeiou",
}
# Multi-character leetspeak spellings of letters.
ASCII_ART_LETTERS = {
    "/\\": "a",
    "|3": "b",
    "|)": "d",
    "|-|": "h",
    "|<": "k",
    "|_": "l",
    "|\\/|": "m",
    "|\\|": "n",
    "()": "o",
    "|2": "r",
    "|_|": "u",
    "\\/": "v",
    "\\/\\/": "w",
    "><": "x",
}
# Cyrillic letters, mapped to the Latin letters they resemble.
HOMOGLYPHS = {
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "ј": "j",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "х": "x",
    "у": "y",
}
# The soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Joiners appear inside a split word; any separator can appear between the letters of a spaced word.
JOINER_CHARS = ".-_~"
SEPARATOR_CHARS = JOINER_CHARS + " ,/"
# Lookalikes that also serve as padding between letters.
FILLER_CHARS = "*+|"
MAX_GAP_WIDTH = 3
# Maximum distance a span extends from its anchor. Text beyond it is decoded from its own anchors.
MAX_SCAN_BYTES = 4096

# Channel costs, in nats.
LOOKALIKE_COST = 2.0
FILLER_COST = 2.0
SEPARATOR_COST = 0.5
REPEAT_COST = 1.0
# Costs of deleting the gap between two pieces: with isolated glyphs on both sides, and otherwise.
UNEVEN_GAP_COST = 2.0
WORD_GAP_COST = 6.0

Arc = tuple[bytes, float]


def _build_alternation(literals: Iterable[str]) -> bytes:
    longest_first = sorted(literals, key=len, reverse=True)
    return b"(?:%s)" % b"|".join(
        re.escape(literal.encode()) for literal in longest_first
    )


def _build_byte_mask(characters: bytes) -> bytes:
    return bytes(byte in characters for byte in range(256))


_LETTERS = string.ascii_lowercase.encode()
_SIGNS = "".join(LOOKALIKES).encode()
_IS_LETTER, _IS_SIGN, _IS_JOINER = map(
    _build_byte_mask, (_LETTERS, _SIGNS, JOINER_CHARS.encode())
)
_IS_ASCII_GLYPH = _build_byte_mask(_LETTERS + _SIGNS)
_IS_GLYPH = _build_byte_mask(_LETTERS + _SIGNS + bytes(range(0x80, 0x100)))
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")

_CHARACTER = rb"[%s]|[\x80-\xff][\x80-\xbf]*" % re.escape(_LETTERS + _SIGNS)
_GLYPH = b"(?>%s|%s)" % (_build_alternation(ASCII_ART_LETTERS), _CHARACTER)
# Treat an exclamation mark after a word as punctuation.
_ISOLATED_GLYPH = b"%s(?!(?!!)%s)" % (_GLYPH, _GLYPH)
_SEPARATOR = _build_alternation(SEPARATOR_CHARS)
# All gaps in a spaced word have the same width, so a wider gap ends the word.
_SPACED_WORD = re.compile(
    b"|".join(
        b"%s(?:%s{%d}%s){2,}" % (_GLYPH, _SEPARATOR, width, _ISOLATED_GLYPH)
        for width in range(1, MAX_GAP_WIDTH + 1)
    )
)
_SPLIT_WORD = re.compile(
    b"%s++(?:%s%s++)*+" % (_GLYPH, _build_alternation(JOINER_CHARS), _GLYPH)
)
_GAP = re.compile(b"%s*" % _SEPARATOR)
_LONE = re.compile(_ISOLATED_GLYPH)
_SEGMENT = re.compile(b"(%s)|(%s+)" % (_GLYPH, _SEPARATOR))
_RARE_GLYPHS = re.compile(
    b"%s%s*"
    % ((_build_alternation([*ASCII_ART_LETTERS, *HOMOGLYPHS, *INVISIBLE_CHARS]),) * 2)
)
_REPEATED_LETTER_RUN = re.compile(rb"([a-z])\1{3,}")

# Homoglyph substitution has zero cost because the character model doesn't penalize mixed scripts.
_LETTER_ARCS = {
    glyph.encode(): [(letter.encode(), cost) for letter in letters]
    for table, cost in (
        (LOOKALIKES | ASCII_ART_LETTERS, LOOKALIKE_COST),
        (HOMOGLYPHS, 0.0),
    )
    for glyph, letters in table.items()
}
_INVISIBLES = {character.encode() for character in INVISIBLE_CHARS}
_FILLERS = {character.encode() for character in FILLER_CHARS}


def build_lattice(span: bytes) -> Iterator[list[Arc]]:
    """Yield the candidate decodings and their channel costs for each glyph or gap in a span."""
    start = 0
    while start < len(span):
        end = _find_piece_end(span, start, len(span))
        segments = _SEGMENT.findall(
            _REPEATED_LETTER_RUN.sub(rb"\1\1\1", span[start:end])
        )
        yield from _build_piece_lattice(segments)
        start = _GAP.match(span, end).end()
        if start > end:
            is_uneven = (len(segments) == 1 or segments[-2][1]) and _LONE.match(
                span, start
            )
            deletion_cost = UNEVEN_GAP_COST if is_uneven else WORD_GAP_COST
            yield [(span[end:start], 0.0), (b"", deletion_cost)]


def _build_piece_lattice(segments: list[tuple[bytes, bytes]]) -> Iterator[list[Arc]]:
    num_gaps = sum(bool(gap) for _, gap in segments)
    # Sparse gaps are more likely to be real separators, so they cost more to delete.
    deletion_cost = SEPARATOR_COST * (len(segments) - num_gaps - 1) / max(num_gaps, 1)
    previous_outputs: set[bytes] = set()
    for glyph, gap in segments:
        if gap:
            yield [(gap, 0.0), (b"", deletion_cost)]
            previous_outputs = set()
        elif glyph in _INVISIBLES:
            yield [(b"", 0.0), (b" ", SEPARATOR_COST)]
        else:
            arcs = [(glyph, 0.0), *_LETTER_ARCS.get(glyph, ())]
            outputs = {output for output, _ in arcs}
            if outputs & previous_outputs:
                arcs.append((b"", REPEAT_COST))
            elif previous_outputs and glyph in _FILLERS:
                arcs.append((b"", FILLER_COST))
            yield arcs
            previous_outputs = outputs


def find_span_around_anchor(
    data: bytes, anchor: int, min_start: int, ambiguous_gaps: Container[int] = ()
) -> tuple[int, int]:
    """Return the start and end offsets of the span around an anchor.

    The span starts at or after ``min_start`` and extends across gaps whose start offsets are in
    ``ambiguous_gaps``.
    """
    start = anchor
    min_start = max(min_start, anchor - MAX_SCAN_BYTES)
    max_end = anchor + MAX_SCAN_BYTES
    while start > min_start and _IS_GLYPH[data[start - 1]]:
        start -= 1
    end = _find_piece_end(data, start, max_end)
    while (
        end in ambiguous_gaps and (next_start := _GAP.match(data, end).end()) < max_end
    ):
        end = _find_piece_end(data, next_start, max_end)
    return start, end


def _find_piece_end(data: bytes, start: int, max_end: int) -> int:
    matches = (
        pattern.match(data, start, max_end) for pattern in (_SPACED_WORD, _SPLIT_WORD)
    )
    return max(match.end() for match in matches if match)


def find_anchors(data: bytes) -> np.ndarray:
    """Return the offsets of glyphs that look obfuscated, unsorted and possibly with duplicates."""
    padded = b"\n" + data + b"\n" * 5
    codes = np.frombuffer(padded, np.uint8)
    is_letter, is_lookalike, is_joiner, is_glyph = (
        np.frombuffer(padded.translate(table), bool)
        for table in (_IS_LETTER, _IS_SIGN, _IS_JOINER, _IS_GLYPH)
    )

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        return values[1 + offset : 1 + offset + len(data)]

    continues_word = is_glyph & (codes != ord("!"))
    is_leet = shift(is_lookalike, 0) & (
        shift(is_letter, 1) | shift(is_letter, -1) & shift(continues_word, 0)
    )
    is_repeated = (
        shift(is_letter, 0)
        & (shift(codes, 0) == shift(codes, 1))
        & (shift(codes, 0) == shift(codes, 2))
    )
    is_split = (
        shift(is_glyph, 0)
        & shift(is_joiner, 1)
        & shift(is_glyph, 2)
        & (shift(is_letter, 0) | shift(is_letter, 2))
    )

    starts = np.flatnonzero(shift(is_glyph, 0) & ~shift(is_glyph, -1)) + 1
    ends = starts + _CHARACTER_BYTES[codes[starts]]
    is_isolated = ~continues_word[ends]
    line_nos = np.searchsorted(np.flatnonzero(codes == ord("\n")), starts[is_isolated])
    spaced_offsets = _find_evenly_spaced_glyphs(
        starts[is_isolated], ends[is_isolated], is_letter[starts[is_isolated]], line_nos
    )
    padded_offsets = np.append(
        spaced_offsets, np.fromiter(_find_rare_glyphs(padded), np.int64)
    )
    return np.append(
        np.flatnonzero(is_leet | is_repeated | is_split), padded_offsets - 1
    )


def _find_evenly_spaced_glyphs(
    starts: np.ndarray, ends: np.ndarray, is_letter: np.ndarray, line_nos: np.ndarray
) -> np.ndarray:
    """Return the start offsets of runs of three isolated glyphs with equal, narrow gaps.

    All three must be on the same line, and at least one must be a letter.
    """
    gap_widths = starts[1:] - ends[:-1]
    has_letter = is_letter[:-2] | is_letter[1:-1] | is_letter[2:]
    is_evenly_spaced = (gap_widths[:-1] == gap_widths[1:]) & (
        gap_widths[1:] <= MAX_GAP_WIDTH
    )
    return starts[:-2][is_evenly_spaced & has_letter & (line_nos[:-2] == line_nos[2:])]


def _find_rare_glyphs(padded: bytes) -> Iterator[int]:
    """Yield the start offsets of runs of ASCII-art letters, homoglyphs or invisible characters.

    A run must be adjacent to an ASCII glyph, which excludes ordinary Cyrillic words.
    """
    for match in _RARE_GLYPHS.finditer(padded):
        if (
            _IS_ASCII_GLYPH[padded[match.start() - 1]]
            or _IS_ASCII_GLYPH[padded[match.end()]]
        ):
            yield match.start()
