"""Words of many texts at once, as numpy arrays.

A column of texts arrives in a task as one Arrow buffer of UTF-8 bytes. Words are found and
hashed on that buffer with array operations, so no Python object is made per word. A text's
words are its maximal runs of bytes outside a separator set; every byte of 0x80 and above
belongs to a word.

Word hashes are 64-bit: a polynomial over the word's bytes, mixed. They serve to find
candidates and to compare sequences of several words, where all hashes must agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
"""Texts are handled in slices of about this many bytes; a longer text is a slice of its own."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """A 64-bit value per byte: 0 for separators, equal for A-Z and a-z when folding case."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


BLANKS = b"\t\n\x0b\x0c\r "
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

PLAIN = byte_values(BLANKS, fold_case=False)
"""Words between ASCII white space, letter case kept."""
FOLDED = byte_values(BLANKS, fold_case=True)
"""Words between ASCII white space, A-Z lower-cased."""
ALPHANUMERIC = byte_values(NOT_ALPHANUMERIC, fold_case=True)
"""Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""


class _Powers:
    """Powers of an odd number modulo 2**64, kept between calls and extended when needed."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 1 << 16), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that does not depend on where the run stands."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN.upto(len(values) + 1)[starts])


@dataclass
class Words:
    """Words of a slice of texts. Text ``k`` owns the words ``first[k]:first[k + 1]``."""

    row: int
    """Position of the slice's first text in its batch."""
    data: np.ndarray
    """UTF-8 bytes of all texts of the slice."""
    offsets: np.ndarray
    """Byte offset of each text in ``data``, and the end of the last."""
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def of_text(self) -> np.ndarray:
        """For each word, its text's position in the slice."""
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def byte_slices(column: pa.Array, size: int = SLICE_BYTES, texts: int = 10_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of texts; a null text has no bytes."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, len(column), row + texts)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def words_of(column: pa.Array, values: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, slice by slice."""
    for row, data, offsets in byte_slices(column, size):
        each = values[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = each != 0
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        opens[cuts] = inside[1:-1][cuts]
        closes[cuts - 1] = inside[1:-1][cuts - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(row, data, offsets, np.searchsorted(start, offsets), start, end, run_hashes(each, start, end))


def word_strings(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a slice of texts as an Arrow array, to be compared exactly, and each text's first word.

    ``letters`` gives what each byte becomes in a word; -1 separates words.
    """
    each = letters[data]
    inside = each >= 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    ends = np.append(np.cumsum(inside)[start] - 1, np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(each[inside].astype(np.uint8))])
    return words, np.searchsorted(start, offsets)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
