"""Find passages of benchmark items in training documents.

Of every ten consecutive words, the five-word run of smallest hash is kept as
the fingerprint of that window. Two texts that share ten words therefore share
a fingerprint, however the words stand. Documents and benchmark are joined on
their fingerprints, and a hit is extended to the whole window around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import Words, pieces, span_hashes, utf8, windows, words
from tidemark.llm.blocks import lends_names
from tidemark.session import checkpoint_root

WINDOW_WORDS = 10
RUN_WORDS = 5
# Documents drop fingerprints that this bit table, of fixed size, shows to be in no benchmark item.
TABLE_BITS = 1 << 26

_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 0x20
# Words are runs of digits, letters and characters beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def winnowed(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the smallest hash among its five-word runs."""
    n = len(found.hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.ones(n, bool)
    for back in range(1, WINDOW_WORDS):
        at = found.rows[1:-1] - back
        first[at[(at >= 0) & (at < n)]] = False
    runs = np.arange(len(found.hashes) - RUN_WORDS + 1)
    hashes = span_hashes(found.hashes, runs, runs + RUN_WORDS)
    least = hashes[:n].copy()
    for step in range(1, WINDOW_WORDS - RUN_WORDS + 1):
        np.minimum(least, hashes[step : step + n], out=least)
    first = np.flatnonzero(first)
    return first, least[first]


def _words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    offsets, data = utf8(column)
    for i, j in pieces(offsets):
        yield i, j, words(_lower[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i], _WORD)


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: ``print``, ``window`` hash, ``size`` in words, and the ``items`` that hold it.

    An item of fewer than ten words, but not none, is a window by itself.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, found in _words(batch.column("text")):
                first, prints = winnowed(found)
                hashes = span_hashes(found.hashes, first, first + WINDOW_WORDS)
                counts = np.diff(found.rows)
                short = np.flatnonzero((counts > 0) & (counts < WINDOW_WORDS))
                whole = span_hashes(found.hashes, found.rows[short], found.rows[short + 1])
                row = np.concatenate([np.searchsorted(found.rows, first, side="right") - 1, short]) + i
                yield pa.RecordBatch.from_pydict({
                    "print": np.concatenate([prints, whole]).view(np.int64),
                    "window": np.concatenate([hashes, whole]).view(np.int64),
                    "size": np.concatenate([np.full(len(first), WINDOW_WORDS), counts[short]]).astype(np.int32),
                    "item": batch.column("item").take(pa.array(row)),
                })

    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    held = items.where("item IS NOT NULL").mapInArrow(cut, "print long, window long, size int, item string")
    return held.groupBy("print", "window", "size").agg(F.collect_set("item").alias("items"))


@lends_names("hits", "found", "__row")
def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows, less their text, with what they share with the benchmark.

    Added columns: ``n_words``; ``n_hit``, the words inside any occurrence of
    an item's window; ``spans``, the stretches of hit words as first word and
    end; ``items``, the sorted ids, as strings, of the items with such windows.
    A-Z count as lower case. A null text has no words; a benchmark item with a
    null id is left out; items that share an id count as one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    held = benchmark_windows(benchmark, item, item_text).checkpoint()
    shorter = sorted(r[0] for r in held.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect())
    # 64 places of the table in one row: at most a million rows, however large the benchmark.
    marks = (
        held.withColumn("place", F.col("print").bitwiseAND(TABLE_BITS - 1))
        .groupBy(F.expr("place div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS int)))").alias("bits")).toArrow()
    )
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    sent = spark.sparkContext.broadcast(table)

    docs = docs.drop("n_words", "n_hit", "spans", "items")
    others = docs.drop(text)
    hit = "array<struct<print:long,window:long,size:int,first:int>>"
    schema = others.selectExpr("*", "0L AS n_words", f"CAST(array() AS {hit}) AS hits").schema

    def likely(prints: np.ndarray) -> np.ndarray:
        at = prints & np.uint64(TABLE_BITS - 1)
        return np.flatnonzero(sent.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns([text])
            for i, j, found in _words(batch.column(text)):
                first, prints = winnowed(found)
                some = likely(prints)
                first, prints = first[some], prints[some]
                rows = [(prints, span_hashes(found.hashes, first, first + WINDOW_WORDS), first, WINDOW_WORDS)]
                for size in shorter:
                    first, hashes = windows(found, size)
                    some = likely(hashes)
                    rows.append((hashes[some], hashes[some], first[some], size))
                first = np.concatenate([r[2] for r in rows])
                order = np.argsort(first, kind="stable")
                first = first[order]
                row = np.searchsorted(found.rows, first, side="right") - 1
                hits = pa.StructArray.from_arrays([
                    np.concatenate([r[0] for r in rows])[order].view(np.int64),
                    np.concatenate([r[1] for r in rows])[order].view(np.int64),
                    np.concatenate([np.full(len(r[2]), r[3]) for r in rows])[order].astype(np.int32),
                    (first - found.rows[row]).astype(np.int32),
                ], ["print", "window", "size", "first"])
                at = pa.array(np.searchsorted(first, found.rows), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in rest.columns), pa.array(np.diff(found.rows).astype(np.int64)),
                     pa.ListArray.from_arrays(at, hits)],
                    [*rest.schema.names, "n_words", "hits"],
                )

    # The texts are read once; the rows are numbered after they have been written, so the numbers hold.
    scanned = docs.mapInArrow(scan, schema).checkpoint().withColumn("__row", F.monotonically_increasing_id())
    joined = scanned.select("__row", F.explode("hits").alias("hit")).select("__row", "hit.*")
    found = (
        joined.join(held, ["print", "window", "size"])
        .groupBy("__row")
        .agg(
            F.array_sort(F.collect_set(F.struct("first", (F.col("first") + F.col("size")).alias("end")))).alias("found"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    # Joins overlapping or touching windows, in order of their first word.
    spans = F.expr("""
        aggregate(found, CAST(array() AS array<struct<first:int,end:int>>), (done, x) ->
          CASE WHEN size(done) > 0 AND x.first <= element_at(done, -1).end
               THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
                      'first', element_at(done, -1).first, 'end', greatest(element_at(done, -1).end, x.end))))
               ELSE concat(done, array(x)) END)""")
    return (
        scanned.drop("hits").join(found, "__row", "left")
        .withColumn("spans", F.coalesce(spans, F.expr("CAST(array() AS array<struct<first:int,end:int>>)")))
        .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.first)"))
        .withColumn("items", F.coalesce("items", F.expr("CAST(array() AS array<string>)")))
        .select(*others.columns, "n_words", "n_hit", "spans", "items")
    )
