"""Find and remove long passages that occur more than once in a corpus.

Every run of 35 words is a window. Shards of window hashes confirm which
windows recur anywhere. A recurring window always contains the same seed, its
run of eight words of smallest hash, and neighbouring windows share their seed.
Each block of documents compiles the seeds of its confirmed windows into an
Aho-Corasick automaton, streams its documents through it to locate every
occurrence, and checks the windows around each.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import Words, member, pieces, span_hashes, utf8, windows, words
from tidemark.llm.blocks import ASKED, BLOCK, answers, block_count, block_of, in_blocks, in_order, lends_names, question

WINDOW_WORDS = 35
SEED_WORDS = 8


def recurring(keys: list[np.ndarray], _: list) -> list[np.ndarray]:
    """For each block's keys, a bit for whether the key occurs again in the block or in another.

    The lowest bit of a key says that the block has it several times.
    """
    every = np.concatenate(keys)
    order = np.argsort(every)
    plain, several = every[order] >> np.uint64(1), every[order] & np.uint64(1) > 0
    new = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
    size = np.diff(np.append(new, len(plain)))
    again = np.empty(len(every), np.uint8)
    again[order] = np.repeat((size > 1) | np.logical_or.reduceat(several, new), size)
    return np.split(again, np.cumsum([len(own) for own in keys])[:-1])


def seeds(found: Words, first: np.ndarray) -> np.ndarray:
    """First word of the seed of each window, given the windows' first words."""
    runs = np.arange(len(found.hashes) - SEED_WORDS + 1)
    hashes = span_hashes(found.hashes, runs, runs + SEED_WORDS)
    best, at = hashes[first], first.copy()
    for step in range(1, WINDOW_WORDS - SEED_WORDS + 1):
        value = hashes[first + step]
        lower = value < best
        best, at = np.where(lower, value, best), np.where(lower, first + step, at)
    return at


class SeedFinder:
    """An automaton over seeds. Each word is some letters of its number, from alphabets that do not mix."""

    def __init__(self, phrases: np.ndarray):
        self.known = np.unique(phrases)
        # The more letters a word has, the more words can be told apart with 254 letters in all.
        self.size = next(n for n in range(3, 9) if (254 // n) ** n > len(self.known))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        letters = self.letters(phrases.ravel()).reshape(len(phrases), -1)
        for row in letters:
            self.automaton.add_word(row.tobytes().decode("latin-1"))
        self.automaton.make_automaton()

    def letters(self, hashes: np.ndarray) -> np.ndarray:
        """``size`` letters for each word; zeros for words that no seed has."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        number = np.where(self.known[at] == hashes, at + 1, 0)
        base, place = 254 // self.size, np.arange(self.size)
        parts = number[:, None] // base ** place[::-1] % base
        return np.where(number[:, None] > 0, parts + base * place + 1, 0).astype(np.uint8)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """First word of every seed that stands among these words."""
        text = self.letters(hashes).tobytes().decode("latin-1")
        ends = np.fromiter((end for end, _ in self.automaton.iter(text)), np.int64)
        return (ends + 1) // self.size - SEED_WORDS


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct keys, the lowest bit set where a key stands several times."""
    plain = np.sort(hashes >> np.uint64(1))
    new = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]])[: len(plain)])
    several = np.diff(np.append(new, len(plain))) > 1
    return plain[new] << np.uint64(1) | several.astype(np.uint64)


@lends_names(BLOCK)
def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``n_words``, ``n_removed`` and ``kept``: the words outside recurring passages, joined by one blank.

    Words stand between ASCII white space. A word goes if a window of 35 words
    that covers it stands anywhere else too, in the same text or another. All
    occurrences go, the first one too. Windows are judged on the texts as
    given. A null text has no words, and a text of fewer than 35 words loses
    none. Other columns but the text pass through.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    blocks = block_count(docs, text)
    dealt = in_blocks(docs, blocks)

    def parts(table: pa.Table):
        offsets, data = utf8(table[text])
        for i, j in pieces(offsets):
            own, bounds = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            yield own, bounds, words(own, bounds)

    def ask(table: pa.Table) -> pa.Table:
        hashes = [windows(found, WINDOW_WORDS)[1] for _, _, found in parts(table)]
        return question(block_of(table), _distinct(np.concatenate(hashes)), blocks)

    replies = answers(dealt.groupBy(BLOCK).applyInArrow(ask, ASKED), recurring)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        read = [(*part, *windows(part[2], WINDOW_WORDS)) for part in parts(table)]
        keys = _distinct(np.concatenate([r[4] for r in read])) >> np.uint64(1)
        confirmed = keys[in_order(replies, np.uint8) > 0]
        phrases = [np.zeros((0, SEED_WORDS), np.uint64)]
        for _, _, found, first, hashes in read if len(confirmed) else ():
            _, once = np.unique(hashes >> np.uint64(1), return_index=True)
            once = once[member(hashes[once] >> np.uint64(1), confirmed)]
            at = np.unique(seeds(found, first[once])) if len(once) else once
            phrases.append(found.hashes[at[:, None] + np.arange(SEED_WORDS)])
        phrases = np.concatenate(phrases)
        finder = SeedFinder(phrases) if len(phrases) else None
        kept, counts, removed = [], [], []
        for data, bounds, found, first, hashes in read:
            covered = np.zeros(len(found.hashes) + 1, np.int64)
            at = finder.find(found.hashes) if finder and len(first) else first[:0]
            if len(at):
                # Windows that hold a located seed begin at it or at up to 27 words before it.
                near = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(near, np.maximum(at - (WINDOW_WORDS - SEED_WORDS), 0), 1)
                np.add.at(near, at + 1, -1)
                some = np.flatnonzero(np.cumsum(near)[first] > 0)
                again = first[some[member(hashes[some] >> np.uint64(1), confirmed)]]
                np.add.at(covered, again, 1)
                np.add.at(covered, again + WINDOW_WORDS, -1)
            stays = np.cumsum(covered)[:-1] == 0
            raw, total = data.tobytes(), np.concatenate([[0], np.cumsum(~stays)])[found.rows]
            gone = np.diff(total)
            for i, (a, b) in enumerate(zip(found.rows.tolist(), found.rows[1:].tolist())):
                own = raw[bounds[i] : bounds[i + 1]].split()
                kept.append(b" ".join(compress(own, stays[a:b].tolist()) if gone[i] else own))
            counts.append(np.diff(found.rows))
            removed.append(gone)
        new = {
            "n_words": np.concatenate(counts).astype(np.int64), "n_removed": np.concatenate(removed).astype(np.int64),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
        return pa.table({name: new[name] if name in new else table[name] for name in schema.names})

    schema = docs.drop(text).selectExpr("*", "0L AS n_words", "0L AS n_removed", "'' AS kept").schema
    return dealt.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(remove, schema)
