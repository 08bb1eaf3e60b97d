"""Questions about the whole corpus, asked a block of documents at a time.

A document often needs to know something about its words or lines that only
the whole corpus can tell, such as how often they occur. One row per word
would be shuffled twice and sorted; here the documents are dealt into blocks
of bounded size, and each block

1. asks once for each distinct key it holds, sending packed arrays to shards
   that own a range of the keys,
2. gets an answer of one value per key, in the order asked, and
3. combines the answers with its texts.

Every shard sees a key once per block at most, so a key that fills a third of
the corpus costs no more than a rare one. Blocks and shards are numbered from
the size of the input, so none of them grows with it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "__block"
# Text bytes of a block, which one Python task holds in memory at a time.
BLOCK_BYTES = 8 << 20

NOTHING = np.zeros(0, np.uint8)

ASKED = f"{BLOCK} long, shard long, keys binary, extra binary"
ANSWERED = f"{BLOCK} long, shard long, answer binary"


def lends_names(*names: str):
    """Let an operator use column names of its own on documents that may have them too.

    Such columns of the documents are renamed on the way in and back again on the way out.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def renamed(docs: DataFrame, *args, **options) -> DataFrame:
            taken = {name: f"{name}:own" for name in names if name in docs.columns}
            found = operator(docs.withColumnsRenamed(taken), *args, **options)
            return found.withColumnsRenamed({new: old for old, new in taken.items()})

        return renamed

    return decorate


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks of about ``block_bytes`` that the texts fill."""
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // block_bytes) + 1


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The rows with the number of their block, which depends on nothing but the row."""
    plain = [F.col(f"`{f.name}`") for f in docs.schema if isinstance(f.dataType, T.AtomicType)]
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*plain), F.lit(blocks)).cast("long"))


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, the first of every value before the second ones; like bytes stand together and compress well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(sent: pa.Buffer, kind: np.dtype | type) -> np.ndarray:
    """The values that ``planes`` turned into bytes, as one flat array."""
    parts = np.frombuffer(sent, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(kind).ravel()


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's keys begin among sorted, evenly spread 64-bit keys."""
    step = 2**64 // shards + 1
    cuts = np.array([min(i * step, 2**64 - 1) for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]]).astype(np.int64)


def question(block: int, keys: np.ndarray, shards: int, extra: np.ndarray = NOTHING) -> pa.Table:
    """A block's sorted keys, and one extra value or row for each if there is more to say, cut by shard.

    Keys are sent as their distances, and extra rows a column at a time.
    """
    at = shard_bounds(keys, shards)
    full = [i for i in range(shards) if at[i + 1] > at[i]]
    return pa.table({
        BLOCK: pa.array([block] * len(full), pa.int64()),
        "shard": pa.array(full, pa.int64()),
        "keys": pa.array([planes(np.diff(keys[at[i] : at[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
        "extra": pa.array([planes(extra[at[i] : at[i + 1]].T) for i in full], pa.binary()),
    })


def answers(asked: DataFrame, answer: Callable[[list[np.ndarray], list[pa.Buffer]], list[np.ndarray]]) -> DataFrame:
    """Let each shard answer its blocks: ``answer`` gets their keys and extras and returns an array for each."""

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(k.as_buffer(), np.uint64)) for k in table["keys"]]
        given = answer(keys, [e.as_buffer() for e in table["extra"]])
        return pa.table({
            BLOCK: table[BLOCK],
            "shard": table["shard"],
            "answer": pa.array([planes(a) for a in given], pa.binary()),
        })

    return asked.groupBy("shard").applyInArrow(reply, ANSWERED)


def in_order(replies: pa.Table, kind: np.dtype | type, columns: int = 1) -> np.ndarray:
    """A block's answers from all shards, in the order of its sorted keys; rows if they were sent as several columns."""
    if not replies.num_rows:  # Spark passes a table without columns
        return np.zeros((0, columns) if columns > 1 else 0, kind)
    parts = sorted(zip(replies["shard"].to_pylist(), replies["answer"]), key=lambda x: x[0])
    found = [from_planes(a.as_buffer(), kind) for _, a in parts]
    return np.concatenate([a.reshape(columns, -1).T for a in found] if columns > 1 else found)


def block_of(table: pa.Table) -> int:
    """The number of the block whose rows these are."""
    return table[BLOCK][0].as_py()
