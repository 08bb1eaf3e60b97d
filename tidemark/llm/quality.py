"""A quality classifier: logistic regression on hashed word n-grams.

A document is a sparse vector: the shares of its words and word pairs, hashed
into a fixed number of places. The weights are learned from a bounded sample of
labelled documents with follow-the-regularised-leader updates, which keep the
weights of uninformative places at zero; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import mix, pieces, utf8, words

PLACES = 1 << 20
# Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 10_000

# Words are runs of letters and digits, and runs of other signs.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
# Stand-ins for a word that repeats the one before it, or the one before that.
_AGAIN, _ALTERNATE = np.uint64(1), np.uint64(2)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words and word pairs of each text, and where each text's places begin.

    Every text has place 0 once, which carries the intercept.
    """
    found = words(data, bounds, _KINDS)
    own = found.hashes
    seen = own.copy()
    seen[2:][own[2:] == own[:-2]] = _ALTERNATE
    seen[1:][own[1:] == own[:-1]] = _AGAIN
    pairs = seen.copy()
    pairs[1:] = seen[:-1] * np.uint64(31) + seen[1:]
    edge = found.rows[:-1]
    edge = edge[edge < len(own)]
    seen[edge] = own[edge]
    pairs[edge] = own[edge] + np.uint64(3)
    n = np.diff(found.rows)
    at = np.concatenate([[0], np.cumsum(2 * n + 1)])
    out = np.zeros(at[-1], np.int32)
    slot = np.arange(len(own)) + np.repeat(at[:-1] + 1 - found.rows[:-1], n)
    out[slot] = mix(seen) % np.uint64(PLACES - 1) + np.uint64(1)
    out[slot + np.repeat(n, n)] = mix(pairs + np.uint64(7)) % np.uint64(PLACES - 1) + np.uint64(1)
    return out, at


def learn(
    examples: list[np.ndarray], labels: np.ndarray, passes: int = 4, rate: float = 2.0, l1: float = 1e-4, l2: float = 1e-4
) -> np.ndarray:
    """Weights after some passes of follow-the-regularised-leader updates over the examples."""
    lead, squares = np.zeros(PLACES), np.zeros(PLACES)
    vectors = []
    for places in examples:
        at, count = np.unique(places, return_counts=True)
        value = count / max(len(places) - 1, 1)
        value[0] = 1.0
        vectors.append((at, value))

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1e-3 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            at, value = vectors[i]
            now = weight(lead[at], squares[at])
            gap = 1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - labels[i]
            slope = gap * value
            grown = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weight(lead, squares).astype(np.float32)


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> np.ndarray:
    """Learn weights from the documents whose ``label`` is 0 or 1.

    Of more than ``sample_rows`` labelled ids, those with the smallest hashes
    are used, whatever the size or order of the tables. Rows without an id or
    label are left out; without any example all weights are 0.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    chosen = (
        marked.groupBy(key).agg(F.max(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64(key), key).limit(sample_rows)
    )
    # The sample is bounded, so it can be sent to where the documents are.
    examples = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "__label", F.lit(0).alias("all"))

    def fit(table: pa.Table) -> pa.Table:
        offsets, data = utf8(table[text])
        found = []
        for i, j in pieces(offsets):
            places, at = features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            found += np.split(places, at[1:-1])
        # A fixed order makes the weights the same wherever the rows came from.
        order = sorted(range(len(found)), key=lambda i: (len(found[i]), found[i].tobytes()))
        known = np.array(table["__label"])
        weights = learn([found[i] for i in order], known[order])
        used = np.flatnonzero(weights)
        return pa.table({"place": pa.array(used, pa.int32()), "weight": pa.array(weights[used], pa.float32())})

    learned = examples.groupBy("all").applyInArrow(fit, "place int, weight float").toArrow()
    weights = np.zeros(PLACES, np.float32)
    weights[learned["place"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """The rows with the chance, from 0 to 1, that their label is 1, in column ``into``.

    A null text counts as empty and gets the score of a text without words.
    Other columns pass through; one named ``into`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(into)
    schema = docs.selectExpr("*", f"0D AS `{into}`").schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(text))
            out = np.zeros(batch.num_rows)
            for i, j in pieces(offsets):
                places, at = features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                held = sent.value[places].astype(np.float64)
                first = held[at[:-1]].copy()
                held[at[:-1]] = 0
                total = np.add.reduceat(held, at[:-1])
                logit = first + total / np.maximum(np.diff(at) - 1, 1)
                out[i:j] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, into])

    return docs.mapInArrow(scored, schema)
