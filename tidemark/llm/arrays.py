"""Texts as byte arrays: word spans, rolling hashes and shingles, computed a megabyte at a time.

Arrow hands a Python task its texts as one UTF-8 buffer. The helpers here find
words in that buffer and hash them without making a Python string per word.
A hash is a polynomial over the bytes modulo 2**64, taken from running sums,
so the hash of any span costs a subtraction and a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C55)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
# Rows are handled in pieces of about this many bytes; a longer row is a piece of its own.
PIECE_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 20

# Bytes of a word between ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_byte_values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {int(BASE): np.ones(1, np.uint64), int(INVERSE): np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, kept and grown between calls."""
    known = _powers[int(base)]
    if len(known) < n:
        steps = np.full(max(n, SEGMENT_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span values[start:end]; equal contents give equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span of ``data``."""
    return span_hashes(_byte_values[data], starts, ends)


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each of many ascending, disjoint byte spans, about a megabyte of them at a time.

    Short stretches keep the running sums in the processor's cache.
    """
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        upto = max(int(np.searchsorted(ends, at + SEGMENT_BYTES, side="right")), done + 1)
        hashes[done:upto] = byte_hashes(data[at : ends[upto - 1]], starts[done:upto] - at, ends[done:upto] - at)
        done = upto
    return hashes


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bounds - bounds[0], held[bounds[0] : bounds[-1]]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold up to ``limit`` bytes each, or a single longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of some rows: byte spans, hashes, and for each row the number of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes of one kind, never across the row bounds; kind 0 stands between words.

    ``kinds`` has the kind of each of the 256 byte values. ``rows`` has one
    more entry than there are rows: the words of row i are numbers rows[i] to
    rows[i+1].
    """
    kind = kinds[data]
    first, last = kind > 0, kind > 0
    change = kind[1:] != kind[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    change[edges - 1] = True
    first[1:] &= change
    last[:-1] &= change
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, text_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one row."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    fits = np.ones(n, bool)
    for back in range(1, size):
        at = found.rows[1:-1] - back
        fits[at[(at >= 0) & (at < n)]] = False
    first = np.flatnonzero(fits)
    return first, span_hashes(found.hashes, first, first + size)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row's hashes begin.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    first, hashes = windows(found, size)
    counts = np.diff(found.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.concatenate([first, found.rows[short]])
        hashes = np.concatenate([hashes, span_hashes(found.hashes, found.rows[short], found.rows[short + 1])])
        order = np.argsort(first, kind="stable")
        first, hashes = first[order], hashes[order]
    return hashes, np.searchsorted(first, found.rows)


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
