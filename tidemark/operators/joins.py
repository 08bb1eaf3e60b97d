"""As-of lookups expressed as one window per symbol.

An as-of join finds, for each key row, the newest row of another table at
or before (or strictly before) the key's day. Rather than a range join, whose
pairs grow with the product of both sides, the key rows and the value rows
are stacked and one ordered window per symbol carries the newest value row
forward. Work is linear in both inputs, and each window holds one symbol's
history, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    keys: DataFrame,
    rows: DataFrame,
    sym: str,
    day: str,
    values: Sequence[str],
    strict: bool = False,
    row_day: str | None = None,
) -> DataFrame:
    """For each distinct (sym, day) of ``keys``, the newest ``rows`` row on or before the day.

    ``rows`` must carry columns ``sym`` and ``row_day`` (default ``day``) and
    the ``values``; its newest qualifying row's day comes back as
    ``asof_day``. With ``strict`` the row must be strictly before the day.
    Keys without a qualifying row get NULLs. A NULL value is returned as is;
    older rows are never consulted.
    """
    row_day = row_day or day
    payload_cols = [F.col(row_day).alias("asof_day"), *[F.col(v) for v in values]]
    payload_type = rows.select(F.struct(*payload_cols).alias("p")).schema["p"].dataType
    k = keys.select(sym, day).distinct().select(
        F.col(sym).alias("_sym"),
        F.col(day).alias("_day"),
        F.lit(0 if strict else 1).alias("_kind"),
        F.lit(None).cast(payload_type).alias("_p"),
    )
    r = rows.select(
        F.col(sym).alias("_sym"),
        F.col(row_day).alias("_day"),
        F.lit(1 if strict else 0).alias("_kind"),
        F.struct(*payload_cols).alias("_p"),
    )
    is_key = F.col("_kind") == (0 if strict else 1)
    w = (
        Window.partitionBy("_sym")
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = k.unionByName(r).withColumn("_found", F.last("_p", ignorenulls=True).over(w))
    return stacked.where(is_key).select(
        F.col("_sym").alias(sym),
        F.col("_day").alias(day),
        F.col("_found.asof_day").alias("asof_day"),
        *[F.col(f"_found.{v}").alias(v) for v in values],
    )
