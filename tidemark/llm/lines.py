"""Remove lines that earlier documents already have.

Most lines occur once. Each shard of line hashes therefore keeps two Bloom
filters, one for hashes seen once and one for hashes seen again, and only lines
that the second filter suspects are sent out with their documents' ids to be
confirmed exactly. The document with the smallest id keeps the line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import NOT_SPACE, pieces, text_hashes, utf8
from tidemark.llm.blocks import (
    ASKED, BLOCK, answers, block_count, block_of, in_blocks, in_order, lends_names, question,
)

# Shorter keys are left alone: a lone heading or bracket is no copy.
KEY_CHARACTERS = 10
FILTER_BITS_PER_KEY = 12
FILTER_PROBES = 4
NO_ID = 2**63 - 1

_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 0x20


class BloomFilter:
    """A set of 64-bit hashes that never forgets one and rarely believes a stranger."""

    def __init__(self, keys: int):
        self.size = np.uint64(max(64, keys * FILTER_BITS_PER_KEY))
        self.bits = np.zeros(int(self.size) // 8 + 1, np.uint8)

    def places(self, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of each probe of each key."""
        step = (keys >> np.uint64(32)) | np.uint64(1)
        at = [(keys + np.uint64(i) * step) % self.size for i in range(FILTER_PROBES)]
        return [((a >> np.uint64(3)).astype(np.int64), np.uint8(1) << (a & np.uint64(7)).astype(np.uint8)) for a in at]

    def add(self, keys: np.ndarray) -> None:
        for byte, bit in self.places(keys):
            np.bitwise_or.at(self.bits, byte, bit)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for byte, bit in self.places(keys):
            found &= (self.bits[byte] & bit) > 0
        return found


def suspects(keys: list[np.ndarray], _: list) -> list[np.ndarray]:
    """For each block's keys, whether another block seems to have them too, or the block marked them itself.

    The lowest bit of a key says that the block has it in several documents.
    """
    total = sum(map(len, keys))
    once, again = BloomFilter(total), BloomFilter(total)
    for own in keys:
        plain = own >> np.uint64(1)
        again.add(plain[once.has(plain) | (own & np.uint64(1) > 0)])
        once.add(plain)
    return [again.has(own >> np.uint64(1)).astype(np.uint8) for own in keys]


class Lines:
    """The lines of some texts: their row, their span, and the hash of each key that is long enough."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        breaks = np.flatnonzero(data == 0x0A)
        self.starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
        self.ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
        self.counts = np.diff(np.searchsorted(breaks, bounds)) + 1
        self.row = np.repeat(np.arange(len(bounds) - 1), self.counts)
        solid = np.flatnonzero(NOT_SPACE[data])
        a, b = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        full = np.flatnonzero(b > a)
        first, last = solid[a[full]], solid[b[full] - 1] + 1
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = characters[last] - characters[first] >= KEY_CHARACTERS
        self.keyed, self.first, self.last = full[long], first[long], last[long]
        self.lower = _lower[data]
        self.hashes = text_hashes(self.lower, self.first, self.last) >> np.uint64(1)

    def second_hashes(self, some: np.ndarray) -> np.ndarray:
        """Another, independent hash of some keys, which with the first tells any two lines apart."""
        return text_hashes(self.lower[::-1], *(len(self.lower) - x[some][::-1] for x in (self.last, self.first)))[::-1]


def _parts(table: pa.Table, key: str, text: str):
    """The lines of a block, a few megabytes at a time, with the ids of their rows."""
    offsets, data = utf8(table[text])
    ids = table[key].cast(pa.int64()).fill_null(NO_ID).to_numpy()
    for i, j in pieces(offsets):
        yield Lines(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]), ids[i:j], data[offsets[i] : offsets[j]]


def _by_key(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with one place, the smallest and the greatest id of each."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    if not len(new):
        return hashes, order, ids, ids
    own = ids[order]
    return ordered[new], order[new], np.minimum.reduceat(own, new), np.maximum.reduceat(own, new)


@lends_names(BLOCK)
def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with repeated lines taken out of their text, and counts ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. A key of at least 10 characters that several documents have
    stays only in the document with the smallest integer id, there as often as
    it stands. Other lines are left as they are. A null text counts as one
    empty line and becomes an empty text. Rows with the same id count as one
    document, and rows without an id as one with the greatest id.
    """
    docs = docs.drop("n_lines", "n_dropped")
    blocks = block_count(docs, text)
    dealt = in_blocks(docs, blocks)

    def ask(table: pa.Table) -> pa.Table:
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for lines, own, _ in _parts(table, key, text):
            hashes.append(lines.hashes)
            ids.append(own[lines.row[lines.keyed]])
        keys, _, low, high = _by_key(np.concatenate(hashes), np.concatenate(ids))
        return question(block_of(table), keys << np.uint64(1) | (low != high).astype(np.uint64), blocks)

    replies = answers(dealt.groupBy(BLOCK).applyInArrow(ask, ASKED), suspects)

    def name(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        every = [lines.hashes for lines, _, _ in _parts(table, key, text)] if replies.num_rows else []
        suspected = np.unique(np.concatenate([np.zeros(0, np.uint64), *every]))[in_order(replies, np.uint8) > 0]
        for lines, own, _ in _parts(table, key, text) if len(suspected) else ():
            some = np.flatnonzero(np.isin(lines.hashes, suspected))
            second = lines.second_hashes(some).view(np.int64)
            found.append(np.stack([lines.hashes[some].view(np.int64), second, own[lines.row[lines.keyed[some]]]], 1))
        rows = np.concatenate(found)
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])[: len(rows)])
        last = np.append(new[1:], len(rows))[: len(new)] - 1
        return pa.table({
            BLOCK: pa.array([block_of(table)] * len(new), pa.int64()),
            "one": rows[new, 0], "two": rows[new, 1], "low": rows[new, 2], "high": rows[last, 2],
        })

    named = dealt.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(
        name, f"{BLOCK} long, one long, two long, low long, high long"
    )
    # One row for each block that has the line, so that even the most common line is a short group.
    same = Window.partitionBy("one", "two")
    confirmed = (
        named.withColumn("owner", F.min("low").over(same)).withColumn("high", F.max("high").over(same))
        .where("owner <> high").select(BLOCK, "one", "owner")
    )

    def drop(table: pa.Table, confirmed: pa.Table) -> pa.Table:
        repeated, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if confirmed.num_rows:
            order = np.argsort(confirmed["one"].to_numpy().view(np.uint64))
            repeated = confirmed["one"].to_numpy().view(np.uint64)[order]
            owner = confirmed["owner"].to_numpy()[order]
        texts, n_lines, n_dropped = [], [], []
        for lines, own, data in _parts(table, key, text):
            at = np.searchsorted(repeated, lines.hashes)
            known = at < len(repeated)
            known[known] = repeated[at[known]] == lines.hashes[known]
            goes = np.zeros(len(lines.starts), bool)
            some = np.flatnonzero(known)
            goes[lines.keyed[some]] = owner[at[some]] != own[lines.row[lines.keyed[some]]]
            raw, kept = data.tobytes(), np.flatnonzero(~goes)
            dropped = np.bincount(lines.row[goes], minlength=len(own))
            cuts = np.concatenate([[0], np.cumsum(lines.counts - dropped)])
            starts, ends = lines.starts[kept].tolist(), lines.ends[kept].tolist()
            texts += [b"\n".join([raw[s:e] for s, e in zip(starts[a:b], ends[a:b])]) for a, b in zip(cuts, cuts[1:])]
            n_lines.append(lines.counts)
            n_dropped.append(dropped)
        new = {text: pa.array(texts, pa.binary()).cast(pa.string())}
        new |= {"n_lines": np.concatenate(n_lines).astype(np.int64), "n_dropped": np.concatenate(n_dropped).astype(np.int64)}
        return pa.table({name: new[name] if name in new else table[name] for name in schema.names})

    schema = docs.selectExpr("*", "0L AS n_lines", "0L AS n_dropped").schema
    return dealt.groupBy(BLOCK).cogroup(confirmed.groupBy(BLOCK)).applyInArrow(drop, schema)
