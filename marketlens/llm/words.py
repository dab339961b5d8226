"""Whole texts as arrays of word hashes, for operators that run inside Arrow tasks.

A batch of texts is one UTF-8 buffer with row offsets.  Words are found and
hashed with array operations over that buffer, so no Python string is made per
word.  A hash has 64 bits; equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays at once; a longer text is one chunk.
CHUNK_BYTES = 4 << 20
_SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count > _SPAN:
        return _powers(_BASE, count), _powers(_INVERSE, count)
    if not _tables:
        _tables[0] = (_powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN))
    return _tables[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a one-to-one mapping)."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the hash value of each byte (0 outside words)."""

    inside: np.ndarray
    values: np.ndarray


def _alphabet(inside: np.ndarray, lower: bool) -> Alphabet:
    codes = np.arange(256)
    if lower:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix(codes.astype(_U) + _U(0x1234567)) | _U(1)
    return Alphabet(inside, np.where(inside, values, _U(0)))


def _spaced() -> Alphabet:
    codes = np.arange(256)
    return _alphabet(~((codes == 32) | ((codes >= 9) & (codes <= 13))), lower=False)


def _normalised() -> Alphabet:
    codes = np.arange(256)
    digit = (codes >= 48) & (codes <= 57)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    return _alphabet(digit | letter | (codes >= 128), lower=True)


#: Words between ASCII white space, unchanged.
SPACED = _spaced()
#: Everything between spaces, line feeds included.
BETWEEN_SPACES = _alphabet(np.arange(256) != 32, lower=False)
#: Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
NORMALISED = _normalised()


class Texts(NamedTuple):
    """Consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order; row ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's rows in pieces of about ``limit`` bytes; NULL reads as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(texts: Texts, alphabet: Alphabet = SPACED) -> Words:
    """All words of the chunk with their hashes and byte positions."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, _U), none, none, np.zeros(len(offsets), np.int64))
    inside = alphabet.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(int(np.searchsorted(ends, base + _SPAN, side="right")), i + 1)
        stop = ends[j - 1]
        up, down = _power_tables(int(stop - base))
        span = alphabet.values[data[base:stop]]
        span *= up[: stop - base]
        at = starts[i:j] - base
        hashes[i:j] = np.add.reduceat(span, at) * down[at]
        i = j
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by first word; the tail has no window."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, _U)
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= _U(_BASE)
        out += hashes[k : k + count]
    return mix(out)


def within_rows(bounds: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of the first ``count`` windows of ``width`` words lie inside one row."""
    inside = np.ones(count, bool)
    cut = bounds[1:-1]
    for back in range(1, width):
        at = cut - back
        inside[at[(at >= 0) & (at < count)]] = False
    return inside


def spread(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Words covered by the windows of ``width`` words flagged in ``starts``."""
    covered = np.zeros(n_words, bool)
    for k in range(width):
        covered[k : k + len(starts)] |= starts
    return covered
