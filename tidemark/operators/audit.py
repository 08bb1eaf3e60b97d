"""Completeness audits and counts over monthly series and daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import month_span


def monthly_gaps(df: DataFrame, code: str = "code", day: str = "day", exclude_like: str = "TD%") -> DataFrame:
    """Series whose row count differs from their inclusive month span, excluding ``exclude_like``.

    Rows are counted, so a repeated row can hide a missing month.
    """
    stats = df.groupBy(code).agg(
        F.min(day).alias("start"), F.max(day).alias("end"), F.count(F.lit(1)).alias("ct")
    )
    return stats.select(
        code, "start", "end", month_span(F.col("start"), F.col("end")).alias("diff"), "ct"
    ).where((F.col("ct") != F.col("diff")) & ~F.col(code).like(exclude_like))


def months_to_reload(df: DataFrame, code: str = "code", day: str = "day", value: str = "value") -> DataFrame:
    """Months between a series' first and last one that have no row, no real value, or several rows.

    Columns: the code, month (yyyyMM), row_count and state, which is
    ``missing``, ``empty`` (NULL and NaN only) or ``repeated``. ``day`` holds
    real days. Only months with rows are shuffled; the missing ones are listed
    behind the month before them.
    """
    number = F.floor(F.col(day) / 10000) * 12 + F.floor(F.col(day) / 100) % 100 - 1
    real = F.col(value).isNotNull() & ~F.isnan(value)
    months = df.groupBy(code, number.alias("_held")).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(real).alias("_real"))
    following = F.lead("_held").over(Window.partitionBy(code).orderBy("_held"))
    grid = months.withColumn("_until", F.coalesce(following - 1, "_held")).select(
        code, "_held", "_rows", "_real", F.explode(F.sequence("_held", "_until")).alias("_month")
    )
    state = (
        F.when(F.col("_month") != F.col("_held"), "missing")
        .when(F.col("_real") == 0, "empty")
        .when(F.col("_rows") > 1, "repeated")
    )
    return grid.select(
        code, (F.floor(F.col("_month") / 12) * 100 + F.col("_month") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("_month") == F.col("_held"), F.col("_rows")).otherwise(0).alias("row_count"), state.alias("state"),
    ).where(F.col("state").isNotNull())


def failing_series_count(gaps: DataFrame) -> DataFrame:
    """One row: how many series fail the completeness check."""
    return gaps.agg(F.count(F.lit(1)).alias("failing_series"))


def yearly_counts(df: DataFrame, code: str = "code", day: str = "day") -> DataFrame:
    """Rows per series and year (day div 10000)."""
    return df.groupBy(code, F.floor(F.col(day) / 10000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def distinct_series(df: DataFrame, code: str = "code") -> DataFrame:
    """Exact number of distinct series codes."""
    return df.agg(F.count_distinct(code).cast("long").alias("n"))


def series_rows(df: DataFrame, code_value, code: str = "code", day: str = "day") -> DataFrame:
    """All rows of one series in date order, numbered from 1.

    The filter reaches the Parquet scan; the numbering window holds one
    series, bounded by its number of months.
    """
    rows = df.where(F.col(code) == F.lit(code_value))
    w = Window.partitionBy(code).orderBy(day)
    return rows.select(F.row_number().over(w).cast("long").alias("pos"), *rows.columns)


def smallest_code(df: DataFrame, code: str = "code") -> DataFrame:
    """One-row frame with the smallest code in text order."""
    return df.agg(F.min(code).alias(code))


def conditional_sum(df: DataFrame, where, cond, name: str = "hits") -> DataFrame:
    """``sum(if(cond, 1, 0))`` over rows matching ``where``: NULL, not 0, when no row matches."""
    rows = df.where(where)
    return rows.agg(
        F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name),
        F.count(F.lit(1)).cast("long").alias("rows_in_range"),
    )
