"""Byte-level BPE encoding and decoding by prefix tables.

Of all tokens that end a prefix of a piece, exactly one can be the last token
of that prefix's encoding: the one that fits behind the encoding of what stands
before it. Keeping that token for every prefix gives the encoding of the whole
piece by walking back from its end, lets text be appended without starting
over, and after an edit leaves everything before the edit as it was.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import pieces, utf8
from tidemark.llm.pretokens import pieces_of

# Bytes of distinct pieces, and pairs of tokens, that a task remembers before it starts over.
# Either takes some 30 MB then.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 2_000_000, 300_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Ranks:
    """The tokens of a rank file and which of them can stand side by side."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        # Finds every token that ends at each byte, the longest first.
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        # By the left token times 2**32 plus the right one.
        self.fitting: dict[int, bool] = {}
        # Ids of whole pieces, packed as 32-bit numbers.
        self.pieces: dict[bytes, bytes] = {}
        self.remembered = 0

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a byte or a token no merge reaches."""
        if token not in self.halves:
            content = self.tokens[token]
            parts = [content[i : i + 1] for i in range(len(content))]
            while len(parts) > 2:
                options = [(self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, i = min(options)
                if rank >= token:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def reachable(self, token: int) -> bool:
        """Whether merges of its own bytes end in ``token``."""
        return len(self.tokens[token]) == 1 or self.split(token) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, put together, are encoded as these two.

        The merges that made both tokens are undone, newest first. If ever the
        two tokens that face each other could have merged sooner than the
        merge just undone, the encoding would have crossed the border.
        """
        pair = left << 32 | right
        known = self.fitting.get(pair)
        if known is None:
            if len(self.fitting) > REMEMBERED_PAIRS:
                self.fitting.clear()
            known = self.fitting[pair] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        tokens, ranks = self.tokens, self.ranks
        sooner = len(tokens) + 1
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < sooner:
                return False
            undo_left, undo_right = self.split(left), self.split(right)
            if undo_left and (left > right or not undo_right):
                # Of equal merges the left one comes first, and this one stands left of the border.
                sooner, left = left, undo_left[1]
            elif undo_right:
                sooner, right = right + 1, undo_right[0]
            else:
                return True


class PrefixEncoder:
    """The encoding of one piece, kept so that it can grow and be edited.

    ``last[i]`` is the last token of the encoding of the first i bytes.
    """

    def __init__(self, ranks: Ranks, piece: bytes = b""):
        self.ranks, self.piece, self.last = ranks, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        self.piece += more
        ranks, last = self.ranks, self.last
        sizes, fits, known = ranks.sizes, ranks.fits, ranks.fitting
        done = len(last)
        for at, token in ranks.finder.iter(self.piece.decode("latin-1"), max(0, done - ranks.longest)):
            end = at + 1
            if end != done:
                continue  # this prefix has its token
            start = end - sizes[token]
            if start:
                fit = known.get(last[start] << 32 | token)
                if fit is None:
                    fit = fits(last[start], token)
            else:
                fit = ranks.reachable(token)
            if fit:
                last.append(token)
                done += 1

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace bytes start to end; only prefixes that reach past ``start`` are encoded anew."""
        rest = new + self.piece[end:]
        self.piece, self.last = self.piece[:start], self.last[: start + 1]
        self.append(rest)

    def tokens(self) -> list[int]:
        """Token ids of the whole piece. A piece that is itself a token stays whole."""
        whole = self.ranks.ranks.get(self.piece)
        if whole is not None:
            return [whole]
        found, at = [], len(self.piece)
        while at:
            found.append(self.last[at])
            at -= len(self.ranks.tokens[found[-1]])
        return found[::-1]


def gathered(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists values[offsets[k]:offsets[k+1]] for every k of ``which``, end to end, and their bounds."""
    sizes = np.diff(offsets)[which]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(bounds[-1]) + np.repeat(offsets[which] - bounds[:-1], sizes)], bounds


def offsets_of(lists: list[bytes], size: int = 1) -> np.ndarray:
    """Where each of many byte strings begins once they are joined, in items of ``size`` bytes."""
    return np.concatenate([[0], np.cumsum([len(x) // size for x in lists], dtype=np.int64)])


def encode_texts(ranks: Ranks, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts between ``bounds``, end to end, and where each text's ids begin."""
    found, known = pieces_of(data, bounds), ranks.pieces
    if ranks.remembered > REMEMBERED_BYTES:
        known.clear()
        ranks.remembered = 0
    for piece in found.distinct:
        if piece not in known:
            whole = ranks.ranks.get(piece)
            ids = [whole] if whole is not None else PrefixEncoder(ranks, piece).tokens()
            known[piece] = np.array(ids, np.int32).tobytes()
            ranks.remembered += len(piece)
    lists = [known[p] for p in found.distinct]
    out, at = gathered(np.frombuffer(b"".join(lists), np.int32), offsets_of(lists, 4), found.which)
    return out, at[found.rows]


# By the digest of their rank file; kept by a worker from one task to the next.
_ranks: dict[bytes, Ranks] = {}


def _shared(docs: DataFrame, rank_path: str):
    """The rank file, read once and sent to the tasks."""
    with open(rank_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """The rows with the token ids of their whole text, as an array in column ``into``, instead of the text.

    ``rank_path`` names a file of byte-level BPE ranks. A null text counts as
    empty and has no tokens. Special strings are encoded as plain text. Other
    columns pass through; one named ``into`` is replaced.
    """
    sent = _shared(docs, rank_path)
    docs = docs.drop(into)
    schema = docs.drop(text).selectExpr("*", f"array(0) AS `{into}`").schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256(sent.value).digest()
        ranks = _ranks.get(digest) or _ranks.setdefault(digest, Ranks(sent.value))
        for batch in batches:
            offsets, data = utf8(batch.column(text))
            others = batch.drop_columns([text])
            for i, j in pieces(offsets):
                ids, at = encode_texts(ranks, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in others.columns), lists], [*others.schema.names, into]
                )

    return docs.mapInArrow(encoded, schema)


def decode(tokens: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """The rows with the bytes that their token ids stand for in binary column ``into``; null ids give none."""
    sent = _shared(tokens, rank_path)
    tokens = tokens.drop(into)
    schema = tokens.selectExpr("*", f"X'' AS `{into}`").schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in read_ranks(sent.value).items()}
        contents = np.array([table.get(i, b"") for i in range(max(table) + 1)], object)
        for batch in batches:
            lists = batch.column(ids)
            held = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64).tolist()
            texts = pa.array([b"".join(contents[held[i:j]]) for i, j in zip([0, *ends], ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, into])

    return tokens.mapInArrow(decoded, schema)
