"""Cut texts into the pieces that byte-level BPE vocabularies encode one by one.

The pieces are the matches of the split pattern used with these vocabularies:
contractions ('s 't 're 've 'm 'll 'd), runs of letters, of digits or of other
signs with one blank before them, and white space, whose last character is left
to the word that follows. Here the cuts follow from the classes of neighbouring
characters, for a whole batch of texts at once.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import tiktoken

from tidemark.llm.arrays import text_hashes

SPACE, LETTER, DIGIT, OTHER = range(4)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version of the installed encoder."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")):
        matcher = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        matched = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return classes


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character begins among UTF-8 bytes, and its code point."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[at].astype(np.int32)
    points = first.copy()
    if len(at) < len(data):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32) & 0x3F
        for size, low, keep in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
            some = np.flatnonzero(first >= low)
            value = first[some] & keep
            for k in range(1, size):
                value = value << 6 | padded[at[some] + k]
            points[some] = value
    return at, points


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The first byte of every piece; each piece ends where the next begins or its text ends."""
    at, points = code_points(data)
    n = len(at)
    if not n:
        return at
    kind = character_classes()[points]
    begins = np.zeros(n + 1, bool)
    begins[np.searchsorted(at, bounds)] = True
    begins[[0, n]] = True
    blank = points == 0x20

    new = begins[:-1].copy()
    new[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~begins[1:-1]
    joined = np.zeros(n, bool)
    joined[1:] = blank[:-1] & ~begins[1:-1] & ~space[1:]
    start = (new & ~joined) | before_word

    # A quote that begins a piece takes the letters of a contraction with it.
    quote = np.flatnonzero((points == 0x27) & start)
    quote = quote[~begins[quote + 1]]
    one = points[quote + 1]
    two = np.where(begins[np.minimum(quote + 2, n)], 0, points[np.minimum(quote + 2, n - 1)])
    takes = np.isin(one, [ord(c) for c in "stmd"]) * 1
    takes[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))] = 2
    quote, takes = quote[takes > 0], takes[takes > 0]
    start[quote + 1] = False
    rest = quote + 1 + takes
    rest = rest[~begins[rest]]
    start[rest[kind[rest] == LETTER]] = True
    return at[start]


class Pieces(NamedTuple):
    """The pieces of some texts: the distinct ones, which of them stands at each place, and each text's first place."""

    distinct: list[bytes]
    which: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def pieces_of(data: np.ndarray, bounds: np.ndarray) -> Pieces:
    """Cut the texts between ``bounds`` into pieces and find the distinct ones."""
    starts = piece_starts(data, bounds)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, first, which = np.unique(text_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    distinct = [raw[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]
    return Pieces(distinct, which, starts, np.searchsorted(starts, bounds))
