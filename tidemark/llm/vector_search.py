"""Nearest vectors by inner product: a matrix product of query and candidate blocks.

Vectors are rounded to 8-bit numbers, whose products are cheap and differ from
the true ones by no more than a bound that follows from what the rounding cut
off. Only pairs that the bound leaves in the running are computed in double
precision, so the result is exact. Blocks keep their best few for each query;
heaps merge them, a bounded number of blocks at a time.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
# Queries whose products with a whole candidate block are held at once.
STRIPE = 256
# Blocks whose best candidates are merged by one task.
MERGED = 64
FOUND = "part long, queries long, query_id long, vec_id long, score double"


class Rounded(NamedTuple):
    """Vectors as 8-bit numbers times a scale, their lengths, and the lengths of what rounding cut off."""

    numbers: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    lost: np.ndarray


def rounded(vectors: np.ndarray) -> Rounded:
    scales = np.abs(vectors).max(axis=1) / 127
    # So small a vector would be divided by zero; it rounds to nothing and is all lost.
    numbers = np.rint(vectors / np.where(scales > 0, scales, np.inf)[:, None]).astype(np.int8)
    lost = np.linalg.norm(vectors - numbers * scales[:, None], axis=1)
    return Rounded(numbers, scales, np.linalg.norm(vectors, axis=1), lost)


def estimates(queries: Rounded, candidates: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all pairs, and how far each may be off."""
    # Products of up to 1000 components are whole numbers that 32-bit floats hold exactly.
    kind = np.float32 if queries.numbers.shape[1] <= 1000 else np.float64
    near = (queries.numbers.astype(kind) @ candidates.numbers.astype(kind).T).astype(np.float64)
    near *= queries.scales[:, None]
    near *= candidates.scales
    off = np.outer(queries.lost, candidates.lengths)
    off += np.outer(queries.lengths + queries.lost, candidates.lost)
    # What floating point itself may add.
    off += np.outer(1e-12 * queries.lengths, candidates.lengths)
    return near, off


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows, -1)


def in_running(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the k nearest of some query: of equal vectors, those with the k+1 smallest ids."""
    order = np.lexsort((ids, *vectors.T))
    new = np.append(True, np.any(vectors[order[1:]] != vectors[order[:-1]], axis=1))
    firsts = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order)))) <= k]


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query the k nearest vectors of other ids: positions of the queries, ids and inner products."""
    kept = in_running(ids, vectors, k)
    ids, vectors = ids[kept], vectors[kept]
    small = rounded(vectors)
    for first in range(0, len(queries), STRIPE):
        stripe = slice(first, first + STRIPE)
        near, off = estimates(rounded(queries[stripe]), small)
        own = query_ids[stripe, None] == ids
        least = np.where(own, -np.inf, near - off)
        sure = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(least), -np.inf)
        running = (near + off >= sure[:, None]) & ~own
        for i, row in enumerate(running):
            some = np.flatnonzero(row)
            scores = (vectors[some] * queries[first + i]).sum(axis=1)
            best = np.lexsort((ids[some], -scores))[:k]
            yield first + i, ids[some[best]], scores[best]


def searchable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def every(blocks: int) -> Column:
    """A copy of the row for each of so many blocks."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def nearest(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` picks, nearest first.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go
    to the smaller id. A query finds rows of all other ids, or as many as there
    are. Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without an id; vectors of different length don't
    meet. If several query rows share an id, the smallest vector is searched.
    """
    rows = table.where(searchable(vector) & F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"),
        F.size(vector).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, groups = total // candidate_block + 1, asking // query_block + 1
    queries = (
        rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
            F.col("id").alias("query_id"), "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("queries"),
            every(parts).alias("part"),
        )
    )
    candidates = rows.select(
        "id", "vector", "length", every(groups).alias("queries"),
        F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"),
    )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {name: [] for name in ("query_id", "vec_id", "score")}
        if asked.num_rows and held.num_rows:
            query_ids = asked["query_id"].to_numpy()
            for i, ids, scores in nearest_in_block(
                query_ids, matrix(asked["vector"], asked.num_rows),
                held["id"].to_numpy(), matrix(held["vector"], held.num_rows), k,
            ):
                found["query_id"].append(np.full(len(ids), query_ids[i]))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        told = {name: np.concatenate(x) if x else np.zeros(0) for name, x in found.items()}
        return tabled(*(asked[name][0].as_py() if asked.num_rows else 0 for name in ("part", "queries")), told)

    def merge(table: pa.Table) -> pa.Table:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for query, vec, score in zip(*(table[name].to_pylist() for name in ("query_id", "vec_id", "score"))):
            # The worst of the best comes first: the smallest product, then the largest id.
            heap, item = heaps[query], (score, -vec)
            if len(heap) < k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)
        best = [(query, -vec, score) for query, heap in heaps.items() for score, vec in heap]
        told = dict(zip(("query_id", "vec_id", "score"), map(np.array, zip(*best))))
        return tabled(table["part"][0].as_py(), table["queries"][0].as_py(), told)

    def tabled(part: int, group: int, told: dict[str, np.ndarray]) -> pa.Table:
        n = len(told["query_id"])
        return pa.table({
            "part": pa.array([part] * n, pa.int64()), "queries": pa.array([group] * n, pa.int64()),
            "query_id": told["query_id"].astype(np.int64), "vec_id": told["vec_id"].astype(np.int64), "score": told["score"].astype(np.float64),
        })

    by = ("length", "queries", "part")
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(search, FOUND)
    while parts > 1:
        parts = (parts - 1) // MERGED + 1
        found = found.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("queries", "part").applyInArrow(merge, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score")
