"""How the tokens of two vocabularies lie over the same text.

Which bytes a token covers is a sparse matrix of tokens by bytes. The product
of one vocabulary's matrix with the transposed other's has an entry for every
pair of tokens that share bytes. Where both vocabularies end a token at the
same byte, the text falls into groups; the product of the matrices of tokens by
groups has an entry for every pair of tokens in one group.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import member, pieces, utf8
from tidemark.llm.token_codec import gathered
from tidemark.session import run_folder

# How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder matches white space recursively; longer runs go to the slower one.
LONGEST_SPACE = 20_000
# A single space between other characters, before which both vocabularies end a token.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
# Text bytes that are aligned and later counted together, unless one text is longer.
PART_BYTES = 2 << 20
# Stretches that are encoded in one go.
TOGETHER = 256
# Characters of distinct stretches that a task remembers before it starts over.
REMEMBERED = 2 << 20


class Incidence(NamedTuple):
    """A matrix of zeros and ones by compressed rows: row i has ones in columns[starts[i]:starts[i+1]]."""

    starts: np.ndarray
    columns: np.ndarray


def transposed(m: Incidence, width: int) -> Incidence:
    """The same matrix by columns, of which there are ``width``."""
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return Incidence(np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=width))]),
                     rows[np.argsort(m.columns, kind="stable")])


def row_work(a: Incidence, b: Incidence) -> np.ndarray:
    """Terms that go into each row of the product a x b, before equal columns are added up."""
    terms = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return terms[a.starts[1:]] - terms[a.starts[:-1]]


def product(a: Incidence, b: Incidence) -> tuple[Incidence, np.ndarray]:
    """a x b row by row: each row of ``a`` picks rows of ``b``, which are added up. Returns places and values."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    terms = b.columns[np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[a.columns] - (ends - sizes), sizes)]
    rows = np.repeat(np.arange(len(a.starts) - 1), row_work(a, b))
    if np.any((rows[1:] == rows[:-1]) & (terms[1:] < terms[:-1])):
        order = np.lexsort((terms, rows))
        terms = terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows[at], minlength=len(a.starts) - 1))])
    return Incidence(starts, terms[at]), np.diff(np.append(at, len(terms)))


class ByteVocabulary:
    """A byte-level BPE vocabulary, whose ids ascend in the order of the merges, from its ``tokenizers`` file."""

    def __init__(self, content: bytes):
        self.content = content
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        described = json.loads(content)
        special = {t["content"] for t in described["added_tokens"]}
        vocabulary = described["model"]["vocab"]
        self.contents = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.contents[i] = bytes(letters[c] for c in token)
        ranks = {token: i for i, token in enumerate(self.contents) if token}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spaces = re.compile(rf"\s{{{LONGEST_SPACE}}}")

    @cached_property
    def slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and self.spaces.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceVocabulary:
    """A sentencepiece vocabulary, which puts a space before each text by itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.contents = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.model.get_piece_size()) for piece in [self.model.id_to_piece(i)]
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Tokens(NamedTuple):
    """Tokens of several texts, end to end, with the byte after each and the first token of each text."""

    ids: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def laid_out(lists: list[list[int]], sizes: np.ndarray, bounds: np.ndarray) -> Tokens:
    """The tokens of all lists, for texts that end at the bytes ``bounds``."""
    ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
    ends = np.cumsum(sizes[ids])
    return Tokens(ids, ends, np.concatenate([[0], np.searchsorted(ends, bounds, side="right")]))


def covered(tokens: Tokens) -> Incidence:
    """Tokens by the bytes they cover."""
    return Incidence(np.concatenate([[0], tokens.ends]), np.arange(tokens.ends[-1] if len(tokens.ends) else 0))


def grouped(tokens: Tokens, ends: np.ndarray) -> Incidence:
    """Tokens by the groups they lie in; ``ends`` has the byte after each group."""
    return Incidence(np.arange(len(tokens.ids) + 1), np.searchsorted(ends, tokens.ends))


class Aligned(NamedTuple):
    """Some stretches of text: counts of tokens, groups and pairs in a group; written groups; links and their bounds.

    A link is the number of a pair of ids among those that the aligner has met.
    """

    numbers: np.ndarray
    groups: list[str]
    links: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Aligns texts by stretches between single spaces, each distinct one only once.

    Both vocabularies begin a token at a space between two other characters
    whatever stands before it, so a text's alignment is that of its stretches.
    """

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = (np.array([len(c) for c in v.contents]) for v in (a, b))
        # Decimal ids with what follows them, for writing groups.
        self.a_words = [np.array([f"{i}{end}" for i in range(len(a.contents))], object) for end in ",|"]
        self.b_words = [np.array([f"{i}{end}" for i in range(len(b.contents))], object) for end in ",;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pairs: dict[int, int] = {}
        self.remembered = 0
        self.seen = Aligned(np.zeros((0, 4), np.int64), [], np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encoded(self, stretches: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of stretches put together; none for a single one of which either vocabulary changes a byte."""
        text = " ".join(stretches)
        ids, whole = (self.a.encode(" " + text), self.b.encode(text)), b" " + text.encode()
        if all(b"".join(map(v.contents.__getitem__, x)) == whole for v, x in zip((self.a, self.b), ids)):
            yield ids
        elif len(stretches) == 1:
            yield [], []
        else:
            for stretch in stretches:
                yield from self.encoded([stretch])

    def learn(self, stretches: list[str]) -> None:
        """Align stretches that were not met before; those that can't be given back count -1 tokens."""
        # Next to white space, a blank would not begin a token.
        loose = [s for s in stretches if s.strip() != s]
        firm = [s for s in stretches if s.strip() == s]
        groups = [firm[i : i + TOGETHER] for i in range(0, len(firm), TOGETHER)] + [[s] for s in loose]
        stretches, ids, sizes = firm + loose, [], []
        for group in groups:
            found = list(self.encoded(group))
            ids += found
            whole = [len(s.encode()) + 1 for s in group]
            sizes += whole if len(found) == 1 and found[0][0] else [n if x else 0 for n, (x, _) in zip(whole, found)]
        new, old = self.align(*zip(*ids), np.cumsum(sizes)), self.seen
        new.numbers[np.array(sizes) == 0] = -1
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        self.remembered += sum(map(len, stretches))
        self.seen = Aligned(
            np.concatenate([old.numbers, new.numbers]), old.groups + new.groups, np.concatenate([old.links, new.links]),
            np.concatenate([old.bounds, new.bounds[1:] + old.bounds[-1]]),
        )

    def align(self, ids_a: list[list[int]], ids_b: list[list[int]], bounds: np.ndarray) -> Aligned:
        """Align stretches that end at the bytes ``bounds``, where both vocabularies end a token."""
        a, b = laid_out(ids_a, self.a_sizes, bounds), laid_out(ids_b, self.b_sizes, bounds)
        shared_end = member(a.ends, b.ends)
        ends = a.ends[shared_end]
        by_group, by_group_b = grouped(a, ends), grouped(b, ends)
        overlap, _ = product(covered(a), transposed(covered(b), int(a.ends[-1]) if len(a.ends) else 0))
        pairs, which = np.unique(np.repeat(a.ids, np.diff(overlap.starts)) << 32 | b.ids[overlap.columns], return_inverse=True)
        links = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in pairs.tolist()], np.int32)[which]
        shared = np.concatenate([[0], np.cumsum(row_work(by_group, transposed(by_group_b, len(ends))))])
        groups = np.concatenate([[0], np.cumsum(shared_end)])
        numbers = np.stack([np.diff(x) for x in (a.rows, b.rows, groups[a.rows], shared[a.rows])], axis=1)
        return Aligned(numbers, self.written(a, b, by_group.columns, by_group_b.columns), links, overlap.starts[a.rows])

    def part(self, number: int, texts: list[str]) -> dict[str, pa.Array]:
        """Result columns for some texts, with their distinct links listed in the first row."""
        if self.remembered > REMEMBERED:
            self.forget()
        cut = [BETWEEN.split(text) if text else [] for text in texts]
        if new := list(set(chain.from_iterable(cut)) - self.known.keys()):
            self.learn(new)
        held = [list(map(self.known.__getitem__, stretches)) for stretches in cut]
        lost = set(np.flatnonzero(self.seen.numbers[:, 0] < 0).tolist())
        if lost:
            held = [[] if lost.intersection(x) else x for x in held]
        rows = np.concatenate([[0], np.cumsum([len(x) for x in held], dtype=np.int64)])
        which = np.fromiter(chain.from_iterable(held), np.int64, rows[-1])
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.seen.numbers[which], axis=0)])
        links, bounds = gathered(self.seen.links, self.seen.bounds, which)
        times = np.bincount(links, minlength=len(self.pairs))
        own = np.flatnonzero(times)
        times, codes = times[own], (np.cumsum(times > 0) - 1)[links]
        pairs = np.fromiter(self.pairs, np.int64, len(self.pairs))[own]
        groups = self.seen.groups
        return {
            **{name: pa.array(x) for name, x in zip(("n_a", "n_b", "n_groups", "n_shared"), np.diff(sums[rows], axis=0).T)},
            "groups": pa.array([";".join(map(groups.__getitem__, x)) for x in held], pa.string()),
            "part": pa.array(np.full(len(texts), number)),
            "links": pa.ListArray.from_arrays(pa.array(bounds[rows], pa.int32()), pa.array(codes, pa.int32())),
            **{name: pa.array([x] + [None] * (len(texts) - 1), pa.list_(pa.int64())) for name, x in (("pairs", pairs), ("times", times))},
        }

    def written(self, a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """The groups of each text: ids of the first vocabulary, a bar, those of the second, and a semicolon between."""
        words = np.empty(len(a.ids) + len(b.ids), object)
        for ids, group, other, side, table in (
            (a.ids, group_a, group_b, "left", self.a_words), (b.ids, group_b, group_a, "right", self.b_words)
        ):
            last = np.append(group[1:] != group[:-1], True)[: len(ids)]
            places = np.arange(len(ids)) + np.searchsorted(other, group, side)
            words[places] = np.where(last, table[1][ids], table[0][ids])
        bounds = (a.rows + b.rows).tolist()
        return ["".join(words[i:j].tolist())[:-1] for i, j in zip(bounds, bounds[1:])]


# By the two vocabulary files; kept by a worker from one task to the next.
_aligners: dict[tuple[str, str], Aligner] = {}


def align(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text: str = "text") -> DataFrame:
    """The rows with the alignment of the tokens of a byte-level and of a sentencepiece vocabulary over " " + text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between bytes at
    which both end a token, ``n_shared`` the pairs of tokens in one group.
    ``groups`` lists the ids, as in ``1,2|7;3|8,9``. ``links`` has a number for
    each pair of tokens that share bytes. It counts from 0 in ``pairs``, the
    distinct pairs of ids of some neighbouring rows of equal ``part``, which
    only the first of them holds, as the first id times 2**32 plus the second;
    ``times`` says how often each occurs. Special strings are plain text. A
    null or empty text, or one that either vocabulary does not give back byte
    by byte, has no tokens. Other columns but the text pass through; those
    named like a result are replaced.
    """
    contents = []
    for path in (byte_vocabulary, piece_vocabulary):
        with open(path, "rb") as file:
            contents.append(docs.sparkSession.sparkContext.broadcast(file.read()))
    rare = "CAST(NULL AS ARRAY<BIGINT>)"
    found = {
        "n_a": "0L", "n_b": "0L", "n_groups": "0L", "n_shared": "0L", "groups": "''", "part": "0L", "links": "array(0)",
        "pairs": rare, "times": rare,
    }
    rows = docs.drop(*found)
    schema = rows.drop(text).selectExpr("*", *[f"{value} AS {name}" for name, value in found.items()]).schema

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (byte_vocabulary, piece_vocabulary)
        if key not in _aligners:
            _aligners[key] = Aligner(ByteVocabulary(contents[0].value), PieceVocabulary(contents[1].value))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets, _ = utf8(batch.column(text))
            others = batch.drop_columns([text])
            for i, j in pieces(offsets, PART_BYTES):
                new = _aligners[key].part(number, [t or "" for t in batch.column(text).slice(i, j - i).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in others.columns), *new.values()], [*others.schema.names, *new]
                )
                number += 1

    return rows.mapInArrow(aligned, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` with how frequent their links are in all rows, instead of the links.

    A pair of ids counts as often as the corpus links it. ``n_links`` is the
    number of links of the row, ``count_sum`` the sum of their pairs' counts,
    and ``n_best`` the number of links whose pair has the highest count that
    its id of the second vocabulary has with any id; ties count. The rows are
    written to shared storage once and come back a part at a time, each with
    the counts of its distinct pairs.
    """
    spark, path = aligned.sparkSession, run_folder(aligned.sparkSession, "alignment")
    aligned.drop("n_links", "n_best", "count_sum").write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    listed = rows.where("pairs IS NOT NULL").select(
        F.col("part").alias("asking"), F.posexplode(F.arrays_zip("pairs", "times")).alias("code", "link")
    ).select("asking", "code", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = listed.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("second", F.col("pair").bitwiseAND(2**32 - 1))
    # One row for each id of the second vocabulary at most.
    best = counts.groupBy("second").agg(F.max("count").alias("most"))
    told = counts.join(best, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = listed.select("asking", "code", "pair").join(told, "pair").select("asking", "code", "count", "best")

    def summed(table: pa.Table, told: pa.Table) -> pa.Table:
        lists = table["links"].combine_chunks()
        sizes, codes = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        new = {"n_links": sizes.astype(np.int64)}
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for name, answer in (("n_best", "best"), ("count_sum", "count")):
            values = np.zeros(told.num_rows, np.int64)
            if told.num_rows:  # Spark passes a table without columns
                values[told["code"].to_numpy()] = told[answer].to_numpy()
            new[name] = np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends])
        return pa.table({name: new[name] if name in new else table[name] for name in schema.names})

    kept = rows.drop("pairs", "times")
    schema = kept.drop("links", "part").selectExpr("*", "0L AS n_links", "0L AS n_best", "0L AS count_sum").schema
    return kept.groupBy("part").cogroup(answers.groupBy("asking")).applyInArrow(summed, schema)
