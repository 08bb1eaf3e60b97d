"""Polled order-book snapshots: normalization, freshness, book levels and board scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, suffix_code

LEVELS = range(1, 6)


def normalize_snapshots(raw: DataFrame) -> DataFrame:
    """Vendor snapshots in our layout.

    The vendor calls shares ``turnover`` and money ``volume``: they become
    volume and amount. ``now`` is the price and ``close`` the previous close.
    Book levels are packed into arrays; NaN becomes NULL, inside arrays too.
    """
    price, pre = nan_to_null("now"), nan_to_null("close")
    return raw.select(
        "seq",
        suffix_code("code").alias("code"),
        "name",
        price.alias("price"),
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        pre.alias("pre_close"),
        nan_to_null("turnover").alias("volume"),
        nan_to_null("volume").alias("amount"),
        F.try_divide(price - pre, F.when(pre != 0, pre)).alias("change"),
        F.array(*[nan_to_null(f"bid{i}") for i in LEVELS]).alias("buy"),
        F.array(*[F.col(f"bid{i}_volume") for i in LEVELS]).alias("buy_volume"),
        F.array(*[nan_to_null(f"ask{i}") for i in LEVELS]).alias("sell"),
        F.array(*[F.col(f"ask{i}_volume") for i in LEVELS]).alias("sell_volume"),
        F.regexp_replace("date", "-", "").try_cast("int").alias("date"),
        F.regexp_replace("time", ":", "").try_cast("int").alias("time"),
    )


def _quote_instant(date: str = "date", time: str = "time"):
    return F.col(date).cast("long") * 1000000 + F.col(time).cast("long")


def fresh_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots that are the first of their code or newer than every earlier poll of it.

    "Earlier" is by ``seq``; "newer" compares (date, time) with the greatest
    seen so far, so stale repeats and older quotes served late are dropped.
    """
    w = Window.partitionBy("code").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(_quote_instant()).over(w)
    return snaps.withColumn("_seen", seen).where(
        F.col("_seen").isNull() | (_quote_instant() > F.col("_seen"))
    ).drop("_seen")


def with_publish_time(df: DataFrame) -> DataFrame:
    """Adds the publishing wall-clock time as text."""
    return df.withColumn("current_time", F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"))


def frame_messages(df: DataFrame, topic: str) -> DataFrame:
    """Each row as ``topic \\x01 {json}``; NULL fields are kept as null."""
    return df.select(F.concat(F.lit(topic), F.lit("\x01"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).alias("value"))


def book_levels(raw: DataFrame) -> DataFrame:
    """One row per snapshot, side and level with that level's price and volume (NaN price becomes NULL)."""
    entries = []
    for side, prefix in (("bid", "bid"), ("ask", "ask")):
        for i in LEVELS:
            entries.append(
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(i).alias("level"),
                    nan_to_null(f"{prefix}{i}").alias("price"),
                    F.col(f"{prefix}{i}_volume").alias("volume"),
                )
            )
    return raw.select("seq", "code", F.inline(F.array(*entries)))


def board_scan(listings: DataFrame, raw: DataFrame, market: str) -> DataFrame:
    """Stocks of one board with their latest polled quote and percent change; no quote keeps NULLs."""
    universe = listings.where(F.col("market") == market).groupBy("ts_code").agg(F.min("name").alias("name"))
    latest = raw.groupBy(suffix_code("code").alias("ts_code")).agg(
        F.max_by(F.struct(nan_to_null("now").alias("now"), nan_to_null("close").alias("pre_close")), F.col("seq")).alias("q")
    )
    j = universe.join(latest, "ts_code", "left")
    now, pre = F.col("q.now"), F.col("q.pre_close")
    gain = F.try_divide(now - pre, F.when(pre != 0, pre)) * 100
    return j.select("ts_code", "name", now.alias("now"), pre.alias("pre_close"), gain.alias("gain"))
