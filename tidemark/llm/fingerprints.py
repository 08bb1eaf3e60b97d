"""Document fingerprints that scale with the document.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the
hash range. A long text so keeps more hashes than a short one, the hashes of a
part are among those of the whole, and fingerprints merge by union, which is
what makes containment measurable between texts of very unequal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import pieces, shingles, utf8, words

SHINGLE_WORDS = 5
# One shingle in so many is kept.
ONE_IN = 8


def sketches(data: np.ndarray, bounds: np.ndarray, one_in: int = ONE_IN) -> list[np.ndarray]:
    """Sorted retained hashes of each text between ``bounds``.

    A text with words of which no hash falls below the threshold keeps its
    smallest one, so that short texts can be compared too. A text without
    words keeps none.
    """
    hashes, at = shingles(words(data, bounds), SHINGLE_WORDS)
    low = hashes < np.uint64(2**64 // one_in)
    kept, cuts = hashes[low], np.concatenate([[0], np.cumsum(low)])[at]
    out = []
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        some = kept[a:b] if b > a else hashes[at[i] : at[i + 1]]
        out.append(np.unique(some) if b > a else some.min(keepdims=True) if len(some) else some)
    return out


def resemblance(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common shingles among all of two texts; 1 for two texts without words."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    every = len(one) + len(other) - common
    return common / every if every else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has; 1 for a part without words."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def merged(one: np.ndarray, other: np.ndarray, one_in: int = ONE_IN) -> np.ndarray:
    """The fingerprint of two texts together, from their fingerprints alone."""
    both = np.union1d(one, other)
    low = both[both < np.uint64(2**64 // one_in)]
    return low if len(low) else both[:1]


def as_bytes(sketch: np.ndarray) -> bytes:
    """A fingerprint as bytes, eight for each hash, in ascending order."""
    return sketch.astype(">u8").tobytes()


def fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", one_in: int = ONE_IN) -> DataFrame:
    """The rows with the fingerprint of their whole text in binary column ``into``.

    A null text counts as empty and has an empty fingerprint. Other columns
    pass through; one named ``into`` is replaced.
    """
    docs = docs.drop(into)
    schema = docs.selectExpr("*", f"X'' AS `{into}`").schema

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(text))
            found = []
            for i, j in pieces(offsets):
                found += sketches(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], one_in)
            prints = pa.array([as_bytes(s) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, into])

    return docs.mapInArrow(marked, schema)
