"""Count the tokens of documents under a byte-level BPE vocabulary, without making the tokens.

A piece of text starts as its bytes. The adjacent pair of lowest rank is merged
again and again; a heap holds the pairs and a linked list the symbols left. The
count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import pieces, utf8
from tidemark.llm.pretokens import pieces_of

# Distinct pieces whose counts a task remembers before it starts over.
REMEMBERED = 500_000


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Counts the tokens of pieces by the merges of a vocabulary file."""

    def __init__(self, vocabulary: str):
        read = json.loads(vocabulary)
        model, before = read["model"], read["pre_tokenizer"]
        if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or read["normalizer"]:
            raise ValueError("a plain byte-level BPE vocabulary is needed")
        added = read["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("special strings that take in what stands around them are not supported")
        names = model["vocab"]
        self.symbol = [0] * 256
        for character, byte in byte_characters().items():
            self.symbol[byte] = names[character]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(names[a], names[b]): (rank, names[a + b]) for rank, (a, b) in enumerate(pairs)}
        strings = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, strings))) if strings else None
        self.known: dict[bytes, int] = {}

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        merges, symbol = self.merges, [self.symbol[b] for b in piece]
        n = left = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i) for i in range(n - 1) if (m := merges.get((symbol[i], symbol[i + 1])))]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or symbol[i] < 0:
                continue
            merge = merges.get((symbol[i], symbol[j]))
            if not merge or merge[0] != rank:
                continue  # one of the two has been merged with another since
            symbol[i], symbol[j] = merge[1], -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((symbol[i], symbol[k])):
                    heappush(heap, (m[0], i))
            h = before[i]
            if h >= 0 and (m := merges.get((symbol[h], symbol[i]))):
                heappush(heap, (m[0], h))
        return left

    def counts(self, found: list[bytes]) -> np.ndarray:
        """Tokens of each piece, remembered between batches."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        out = np.empty(len(found), np.int64)
        for i, piece in enumerate(found):
            n = known.get(piece)
            if n is None:
                n = known[piece] = self.count(piece)
            out[i] = n
        return out

    def text_counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text between ``bounds``; a special string inside a text is one token."""
        specials = []
        if self.special:
            for m in self.special.finditer(data.tobytes()):
                if np.searchsorted(bounds, m.start(), side="right") == np.searchsorted(bounds, m.end(), side="left"):
                    specials.append(m.span())
        cuts = np.unique(np.concatenate([bounds, np.array(specials, np.int64).ravel()])) if specials else bounds
        found = pieces_of(data, cuts)
        sizes = self.counts(found.distinct)[found.which]
        for start, end in specials:
            inside = slice(*np.searchsorted(found.starts, [start, end]))
            sizes[inside] = 0
            sizes[inside.start] = 1
        total = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(total[np.searchsorted(found.starts, bounds)])


# By the digest of their vocabulary; kept by a worker from one task to the next.
_counters: dict[bytes, MergeCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """The rows with the number of tokens of their whole text in column ``into``.

    ``vocabulary_path`` names a byte-level BPE vocabulary in JSON form, read
    once here and sent to the tasks. A null text counts as empty, with 0
    tokens. Other columns pass through; one named ``into`` is replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        content = file.read()
    vocabulary, digest = docs.sparkSession.sparkContext.broadcast(content), hashlib.sha256(content.encode()).digest()
    docs = docs.drop(into)
    schema = docs.selectExpr("*", f"0L AS `{into}`").schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(digest) or _counters.setdefault(digest, MergeCounter(vocabulary.value))
        for batch in batches:
            offsets, data = utf8(batch.column(text))
            n = np.zeros(batch.num_rows, np.int64)
            for i, j in pieces(offsets):
                n[i:j] = counter.text_counts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n)], [*batch.schema.names, into])

    return docs.mapInArrow(counted, schema)
