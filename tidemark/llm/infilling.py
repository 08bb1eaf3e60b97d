"""Texts rearranged so that a model learns to fill in their middle.

Cuts are drawn in characters but made in bytes. The index that converts one
into the other records only characters of several bytes: between them a byte
is a character, so their places follow by arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import pieces, utf8


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class CharIndex:
    """Converts places between characters and bytes of UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        lead = data[leads]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        # Bytes beyond one a character, before each recorded character and after the last.
        self.excess = np.concatenate([[0], np.cumsum(more)])
        self.bytes, self.chars = leads, leads - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """The byte at which each character begins."""
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """The number of characters before each byte, at which one must begin."""
        return places - self.excess[np.searchsorted(self.bytes, places)]


def draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the row's key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90,
                   suffix_first: int = 20, markers: Markers = Markers()) -> DataFrame:
    """The rows with their whole text cut in three and rearranged, in column ``output`` instead of the text.

    Two cuts are drawn anywhere in the text, ends included, from the seed and
    the row's ``key``, so equal keys draw alike. ``form`` is ``psm`` (prefix,
    suffix, middle) or, for ``suffix_first`` percent of the rearranged texts,
    ``spm`` (suffix, prefix, middle). It is ``plain``, with the text unchanged,
    for all but ``percent`` percent, for null and empty texts, and for texts
    that hold a marker. ``n`` counts characters; ``prefix_chars`` and
    ``middle_chars`` are null for plain rows. Other columns pass through;
    those named like a result are replaced.
    """
    length = "CAST(NULL AS BIGINT)"
    found = {"n": "0L", "form": "''", "prefix_chars": length, "middle_chars": length, "output": "''"}
    rows = docs.drop(*found)
    schema = rows.drop(text).selectExpr("*", *[f"{value} AS {name}" for name, value in found.items()]).schema
    before_prefix, before_suffix, before_middle = marks = [m.encode() for m in markers]

    def rearranged(keys: list, data: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        raw, index = data.tobytes(), CharIndex(data)
        firsts = index.to_chars(bounds)
        sizes = np.diff(firsts)
        drawn = np.array([draws(seed, k) for k in keys], np.int64).reshape(-1, 4)
        cuts = np.sort(drawn[:, :2] % (sizes + 1)[:, None], axis=1)
        at = index.to_bytes(firsts[:-1, None] + cuts).tolist()
        forms, outputs = [], []
        for i, (start, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            whole = raw[start:end]
            if not whole or drawn[i, 2] % 100 >= percent or any(m in whole for m in marks):
                forms.append("plain")
                outputs.append(whole)
                continue
            prefix, middle, suffix = raw[start : at[i][0]], raw[at[i][0] : at[i][1]], raw[at[i][1] : end]
            if drawn[i, 3] % 100 < suffix_first:
                forms.append("spm")
                parts = (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
            else:
                forms.append("psm")
                parts = (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
            outputs.append(b"".join(parts))
        plain = np.array([f == "plain" for f in forms], bool)
        return {
            "n": pa.array(sizes), "form": pa.array(forms, pa.string()),
            "prefix_chars": pa.array(cuts[:, 0], mask=plain), "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string()),
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(text))
            others, keys = batch.drop_columns([text]), batch.column(key)
            for i, j in pieces(offsets):
                new = rearranged(
                    keys.slice(i, j - i).to_pylist(), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                )
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in others.columns), *new.values()], [*others.schema.names, *new]
                )

    return rows.mapInArrow(cut, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    second, third, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(second, middle, third))
        .when(form == "spm", F.concat(third, middle, second))
        .otherwise(output)
    )
