"""Score documents by cross-entropy difference between two language models.

Two models are counted over the same corpus: the target model over documents
known to be wanted, the background model over all of them. Both are models of
single words and word pairs, with all words of the corpus as their shared
vocabulary, and both are smoothed alike, so a document's mean difference in
loss per word says how much more it resembles the target than the corpus at
large.

The counts are as large as the corpus makes them and stay distributed: a block
of documents asks the shards that hold them for the counts it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import NOT_SPACE, Words, pieces, utf8, windows, words
from tidemark.llm.blocks import ASKED, BLOCK, answers, block_count, block_of, from_planes, in_order, lends_names, question

# Words are runs of letters, digits and characters beyond ASCII, and runs of other signs.
KINDS = NOT_SPACE.astype(np.uint8)
KINDS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2
# Words and pairs are told apart by the upper 48 bits of their hashes: even among ten billion, one in 28,000 shares its own.
KEY_BITS = np.uint64(2**64 - 2**16)
# Key under which the number of all words is counted.
ALL = np.zeros(1, np.uint64)
# Weight of the single word's estimate in that of a pair, in observations.
SMOOTHING = 4.0


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes with the sums of their rows of ``counts``."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    new = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[new], np.add.reduceat(counts[order], new, axis=0, dtype=counts.dtype) if len(new) else counts[:0]


def totals(keys: list[np.ndarray], extras: list[pa.Buffer]) -> list[np.ndarray]:
    """For each block's keys, how often all blocks together have them: in target documents, and in all."""
    counts = [from_planes(e, np.uint32).reshape(2, -1).T.astype(np.uint64) for e in extras]
    every, total = summed(np.concatenate(keys), np.concatenate(counts))
    return [total[np.searchsorted(every, own)].T for own in keys]


def read(table: pa.Table, text: str) -> Iterator[tuple[int, int, Words, np.ndarray, np.ndarray]]:
    """Ranges of rows with their words, and the first word and key of each pair of words."""
    offsets, data = utf8(table[text])
    for i, j in pieces(offsets):
        found = words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], KINDS)
        first, pairs = windows(found, 2)
        yield i, j, found._replace(hashes=found.hashes & KEY_BITS), first, pairs & KEY_BITS


def losses(found: Words, first: np.ndarray, pairs: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Loss in nats of each word under the target and the background model, given the counts of all ``known`` keys.

    A word's chance is its share of the corpus, times how often the model's
    documents have it against how often that share lets expect, with one
    observation more on both sides. All but the first word of a text are judged
    by the word before them too.
    """
    every, single = counts[0].astype(np.float64), counts[np.searchsorted(known, found.hashes)].astype(np.float64)
    common = single[:, 1:] / every[1]
    chance = common * (single + 1) / (common * every + 1)
    pair = counts[np.searchsorted(known, pairs)].astype(np.float64)
    chance[first + 1] = (pair + SMOOTHING * chance[first + 1]) / (single[first] + SMOOTHING)
    return -np.log(chance)


@lends_names(BLOCK)
def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows, less their text, with ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference``.

    Tokens are words: runs of letters and digits, and runs of other signs.
    Losses are means per token in nats; ``difference`` is target less
    background, and the lower it is, the closer the document is to those whose
    ids are in column ``key`` of ``target_ids``. A text without words, or null,
    has losses of 0. Without any target document the target model only knows
    how common each word is. Repeated or null target ids do not matter.
    """
    docs = docs.drop("n_tokens", "target_loss", "background_loss", "difference")
    blocks = block_count(docs, text)

    def block(*parts: str):
        return F.pmod(F.xxhash64(F.coalesce(*(F.col(p).cast("string") for p in parts))), F.lit(blocks)).cast("long")

    dealt = docs.withColumn(BLOCK, block(key, text))
    # A name of its own keeps the ids apart from the documents' when both come from one table.
    wanted = target_ids.where(F.col(key).isNotNull()).select(F.col(key).alias("wanted")).withColumn(BLOCK, block("wanted"))

    def ask(table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not table.num_rows:  # the ids of this block belong to no document
            return question(0, np.zeros(0, np.uint64), blocks)
        target = np.zeros(table.num_rows, bool)
        if wanted.num_rows:
            target = pc.is_in(table[key], value_set=wanted["wanted"].combine_chunks()).to_numpy()
        keys, counts = [ALL], [np.zeros((1, 2), np.uint32)]
        for i, j, found, first, pairs in read(table, text):
            marked = np.repeat(target[i:j], np.diff(found.rows))
            counts[0] += np.array([[marked.sum(), len(marked)]], np.uint32)
            both = np.concatenate([marked, marked[first]])
            own = summed(np.concatenate([found.hashes, pairs]), np.stack([both, np.ones(len(both))], 1).astype(np.uint32))
            keys.append(own[0])
            counts.append(own[1])
        keys, counts = summed(np.concatenate(keys), np.concatenate(counts))
        return question(block_of(table), keys, blocks, counts)

    asked = dealt.groupBy(BLOCK).cogroup(wanted.groupBy(BLOCK)).applyInArrow(ask, ASKED)
    replies = answers(asked, totals)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        parts = list(read(table, text))
        known = np.unique(np.concatenate([ALL, *(k for _, _, found, _, pairs in parts for k in (found.hashes, pairs))]))
        counts = in_order(replies, np.uint64, 2)
        size, means = np.zeros(table.num_rows, np.int64), np.zeros((table.num_rows, 2))
        for i, j, found, first, pairs in parts:
            size[i:j] = np.diff(found.rows)
            if len(found.hashes):
                loss = losses(found, first, pairs, known, counts)
                total = np.concatenate([np.zeros((1, 2)), np.cumsum(loss, 0)])
                means[i:j] = np.diff(total[found.rows], axis=0) / np.maximum(size[i:j], 1)[:, None]
        new = {
            "n_tokens": size, "target_loss": means[:, 0], "background_loss": means[:, 1],
            "difference": means[:, 0] - means[:, 1],
        }
        return pa.table({name: new[name] if name in new else table[name] for name in schema.names})

    schema = docs.drop(text).selectExpr(
        "*", "0L AS n_tokens", "0D AS target_loss", "0D AS background_loss", "0D AS difference"
    ).schema
    return dealt.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(score, schema)
