"""Operations on the raw feed: watch-list extracts, day gating and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.ticks import F_CODE, split_fields


def extract_symbols(lines: DataFrame, codes: DataFrame, code_col: str = "stock_code") -> DataFrame:
    """Raw lines whose field 4 equals a watch-list code exactly.

    The watch list is joined with a left-semi join on the extracted code;
    Catalyst broadcasts it when its statistics show it is small and
    sort-merges otherwise, so a long list is safe too.
    """
    fields = split_fields(F.col("value"))
    keyed = lines.select(
        "seq", "value", F.when(F.size(fields) >= F_CODE + 1, F.get(fields, F_CODE)).alias("_code")
    )
    wanted = codes.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return keyed.join(wanted, "_code", "left_semi").select("seq", "value")


def valid_trade_days(products: DataFrame) -> DataFrame:
    """Days on which the index reference data has at least one valid product.

    One row per day: bounded by the calendar, so it is safe to broadcast.
    """
    return products.where(F.col("valid") == 1).select("trade_day").distinct()


def trading_day_ticks(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Ticks of days that have at least one valid index product (a broadcast semi join)."""
    return ticks.join(F.broadcast(valid_trade_days(products)), "trade_day", "left_semi")


def for_run_day(ticks: DataFrame, day: int) -> DataFrame:
    """Ticks of one trading day; on a day-partitioned table the filter prunes partitions."""
    return ticks.where(F.col("trade_day") == F.lit(day))


def replay_messages(lines: DataFrame) -> DataFrame:
    """Messages for a topic: key = field 4 of the line (NULL with fewer than 5 fields), value = line."""
    fields = split_fields(F.col("value"))
    return lines.select(
        "seq",
        F.when(F.size(fields) >= F_CODE + 1, F.get(fields, F_CODE)).alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
