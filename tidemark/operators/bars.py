"""Ticks to minute bars, cross-sections and end-of-day rows.

Shuffle plan: the last tick of each (stock, day, minute) is a ``max_by``
hash aggregate on one fixed-width arrival key, which Spark combines map-side
before the exchange without sorting the ticks, so a hot stock costs no more
than its number of minutes. Everything after that works on
bars, which are bounded by ~240 per stock and day whatever the tick rate, and
is windowed per (stock, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import arrival_key, bar_gain, millis_of_day, minute_of

_TICK_FIELDS = ("seq", "realtime", "pre_close", "open", "high", "low", "price", "volume", "amount")
BAR_KEY = ("stock_code", "trade_day", "trade_time")


def _last_by_arrival(df: DataFrame, keys, fields) -> DataFrame:
    """Per key, the fields of the row with the greatest (realtime, seq), as a hash aggregate."""
    keyed = df.withColumn("_k", arrival_key())
    return keyed.groupBy(*keys).agg(*[F.max_by(c, "_k").alias(c) for c in fields])


def minute_last(ticks: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Last tick of each stock, day and minute: greatest realtime, then greatest seq.

    Ticks that differ in a column of ``apart`` are looked at separately.
    """
    return _last_by_arrival(ticks.withColumn("trade_time", minute_of("realtime")), [*BAR_KEY, *apart], _TICK_FIELDS)


def _day_window(order: str = "trade_time") -> Window:
    return Window.partitionBy("stock_code", "trade_day").orderBy(order)


def cumulative_deltas(bars: DataFrame, cols: dict[str, str], order: str = "trade_time") -> DataFrame:
    """For each ``total -> delta`` pair, delta = total minus the previous bar's total that day.

    The day's first bar keeps its total; negative differences are kept.
    """
    w = _day_window(order)
    out = bars
    for total, delta in cols.items():
        out = out.withColumn(delta, F.col(total) - F.lag(total, 1, 0).over(w))
    return out


def stock_minute_bars(last_ticks: DataFrame) -> DataFrame:
    """Bars from ``minute_last`` rows: price, change, gain and per-minute and total turnover."""
    bars = last_ticks.select(
        *BAR_KEY,
        F.col("realtime").alias("real_time"),
        "price",
        "pre_close",
        F.col("volume").alias("total_volume"),
        F.col("amount").alias("total_amount"),
    )
    bars = cumulative_deltas(bars, {"total_volume": "volume", "total_amount": "amount"})
    return bars.select(
        *BAR_KEY,
        "real_time",
        "price",
        "pre_close",
        (F.col("price") - F.col("pre_close")).cast("decimal(18,4)").alias("change"),
        bar_gain(F.col("price"), F.col("pre_close")).alias("gain"),
        F.col("volume").cast("long").alias("volume"),
        "total_volume",
        F.col("amount").cast("long").alias("amount"),
        "total_amount",
    )


def with_previous_bar(last_ticks: DataFrame) -> DataFrame:
    """Pairs each bar with the same stock's previous bar of the same day (NULL for the first)."""
    w = _day_window()
    return last_ticks.select(
        *BAR_KEY,
        F.col("realtime").alias("real_time"),
        "price",
        F.lag("trade_time").over(w).alias("prev_trade_time"),
        F.lag("price").over(w).alias("prev_price"),
    )


def minute_cross_section(bars: DataFrame) -> DataFrame:
    """One row per (day, minute) with a map from stock code to that minute's bar.

    The map holds one entry per stock trading in that minute, so its size is
    bounded by the market's stock count, not by the tick volume.
    """
    entry = F.struct(
        F.col("stock_code"),
        F.struct("price", "gain", "volume", "amount"),
    )
    return bars.groupBy("trade_day", "trade_time").agg(
        F.map_from_entries(F.collect_list(entry)).alias("quotes")
    )


def stock_eod(last_ticks: DataFrame) -> DataFrame:
    """End-of-day row per stock and day, copied from its last tick (greatest realtime, seq).

    Works from ``minute_last`` rows (or raw ticks with a ``trade_time``):
    the day's last tick is the last tick of its last minute.
    """
    last = _last_by_arrival(
        last_ticks, ["stock_code", "trade_day"], ["open", "high", "low", "price", "pre_close", "volume"]
    )
    return last.select(
        "stock_code",
        "trade_day",
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("price").alias("close_price"),
        F.col("pre_close").alias("pre_close_price"),
        "volume",
    )


def running_high_low(last_ticks: DataFrame) -> DataFrame:
    """The day's high and low as of each minute with a bar."""
    w = _day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last_ticks.select(
        *BAR_KEY,
        F.max("high").over(w).alias("high"),
        F.min("low").over(w).alias("low"),
    )


def ticks_per_minute(ticks: DataFrame) -> DataFrame:
    """Tick count per day and minute, in time order."""
    return (
        ticks.groupBy("trade_day", minute_of("realtime").alias("minute"))
        .agg(F.count(F.lit(1)).alias("ticks"))
        .orderBy("trade_day", "minute")
    )


# Width of the arrival-order buckets that split one stock-day of ticks.
SEQ_BUCKET = 100_000


def event_time_advance(ticks: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """How far each tick moves its stock's greatest event time of the day, in arrival order.

    NULL for the day's first tick; negative when the tick is older than one
    already seen. A stock-day of a hot stock can hold a large share of all
    ticks, so the running maximum is taken in two levels: within buckets of
    ``bucket`` consecutive seq values, and across a stock-day's buckets from
    one maximum per bucket. No window holds more than one bucket of ticks.
    """
    t = millis_of_day("realtime")
    timed = ticks.select("seq", "stock_code", "trade_day", "realtime", t.alias("_t"), F.floor(F.col("seq") / bucket).alias("_b"))
    in_bucket = (
        Window.partitionBy("stock_code", "trade_day", "_b")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = Window.partitionBy("stock_code", "trade_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = timed.groupBy("stock_code", "trade_day", "_b").agg(F.max("_t").alias("_bmax"))
    carry = per_bucket.select("stock_code", "trade_day", "_b", F.max("_bmax").over(before).alias("_carry"))
    seen = F.greatest(F.max("_t").over(in_bucket), F.col("_carry"))
    return timed.join(carry, ["stock_code", "trade_day", "_b"], "inner").select(
        "seq", "stock_code", "trade_day", "realtime", (F.col("_t") - seen).cast("long").alias("advance_ms")
    )


def distinct_stocks_approx(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct stocks (one mergeable sketch per task)."""
    return ticks.agg(F.approx_count_distinct("stock_code", rsd).cast("double").alias("approx_stocks"))


def minute_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average price of each stock minute: minute amount / minute volume.

    NULL when the minute traded no volume (or a correction made it negative).
    """
    ratio = F.col("amount").cast("decimal(20,0)") / F.col("volume").cast("decimal(20,0)")
    vwap = F.when(F.col("volume") > 0, F.round(ratio, 4).cast("decimal(18,4)"))
    return bars.select("stock_code", "trade_day", "trade_time", "price", "volume", "amount", vwap.alias("vwap"))


def limit_touches(ticks: DataFrame) -> DataFrame:
    """Per stock and day: whether a valid tick traded at or beyond its upper or lower limit, and when first.

    ``ticks`` carries stock_code, trade_day, realtime, seq, price, upper_limit
    and lower_limit. The first touch is the smallest (realtime, seq) among
    touching ticks; a plain aggregate, combined map-side.
    """
    up = F.col("upper_limit").isNotNull() & (F.col("price") >= F.col("upper_limit"))
    down = F.col("lower_limit").isNotNull() & (F.col("price") <= F.col("lower_limit"))
    key = arrival_key()
    return ticks.groupBy("stock_code", "trade_day").agg(
        F.bool_or(up).alias("touched_upper"),
        F.bool_or(down).alias("touched_lower"),
        F.min_by(F.col("realtime"), F.when(up, key)).alias("first_upper_time"),
        F.min_by(F.col("realtime"), F.when(down, key)).alias("first_lower_time"),
        F.count(F.lit(1)).alias("ticks"),
    )
