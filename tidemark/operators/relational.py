"""Top-k per group, ordered groups, stacking and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import day_date, day_int


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] | None = None, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` within each ``by`` group, numbered from 1.

    ``row_number() <= k`` lets Spark cut each group early (WindowGroupLimit).
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_days_per_month(daily: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` distinct days with the highest daily high per stock and month (ties: earlier day)."""
    per_day = daily.groupBy("stock_code", "trade_dt").agg(F.max("high").alias("high"))
    per_day = per_day.withColumn("month", F.floor(F.col("trade_dt") / 100).cast("int"))
    ranked = top_k(per_day, [F.col("high").desc(), F.col("trade_dt").asc()], n, ["stock_code", "month"])
    return ranked.select("stock_code", "month", "rank", "trade_dt", "high")


def top_amount_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stocks with the largest amount per day (ties: smaller stock code)."""
    ranked = top_k(daily, [F.col("amount").desc(), F.col("stock_code").asc()], k, ["trade_dt"])
    return ranked.select("trade_dt", "rank", "stock_code", "amount")


def sorted_groups(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """All values per key, repeats kept, in ascending order."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def unpivot_pairs(df: DataFrame, ids: Sequence[str], groups: dict[str, Sequence[str]], names: Sequence[str], label: str = "group") -> DataFrame:
    """One row per id and group, carrying that group's columns under common ``names``.

    Types and NULLs are kept: no value goes through text.
    """
    entries = [
        F.struct(F.lit(g).alias(label), *[F.col(c).alias(n) for c, n in zip(cols, names)])
        for g, cols in groups.items()
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def date_spine(calendar: DataFrame, day_col: str = "trade_dt") -> DataFrame:
    """Every calendar day between the least and greatest day, flagged when the calendar lists it.

    The span is one row of bounds exploded into days; the calendar join is
    keyed by day.
    """
    bounds = calendar.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    days = bounds.select(F.explode(F.sequence(day_date("_lo"), day_date("_hi"))).alias("day"))
    days = days.withColumn("day_int", day_int("day"))
    listed = calendar.select(F.col(day_col).alias("day_int")).distinct().withColumn("is_trading_day", F.lit(True))
    return days.join(listed, "day_int", "left").select(
        "day", "day_int", F.coalesce(F.col("is_trading_day"), F.lit(False)).alias("is_trading_day")
    )
