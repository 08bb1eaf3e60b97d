"""Stored minute bars, end-of-day and index tables that take in ticks whenever they come.

A tick that comes after its minute was stored can change that minute's bar, the
volume of the stock's next bar, the stock's day, and every later level of the
indices it belongs to. ``QuoteStore.add`` follows a change along that way: it
merges the last ticks of some minutes into the stored ones, recomputes bars and
days of the stocks that changed and the indices of the days that changed, and
writes only rows whose values differ from the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time, minute_of
from tidemark.operators import bars as B
from tidemark.operators import indices as I
from tidemark.sources.versioned import WRITTEN, VersionedTable

# Seconds after its end at which a minute closes: disorder in the feed, and allowed lateness.
CLOSES_AFTER = 7 + 10

PRICE, LEVEL = "decimal(18,4)", "decimal(20,7)"
SCHEMAS = {
    "minute_last": "stock_code string, trade_day int, trade_time int, seq long, realtime int, "
    + ", ".join(f"{c} {PRICE}" for c in ("pre_close", "open", "high", "low", "price")) + ", volume long, amount long",
    "stock_minute_bars": "stock_code string, trade_day int, trade_time int, real_time int, "
    + ", ".join(f"{c} {PRICE}" for c in ("price", "pre_close", "change"))
    + ", gain decimal(18,6), volume long, total_volume long, amount long, total_amount long",
    "stock_eod": "stock_code string, trade_day int, "
    + ", ".join(f"{c}_price {PRICE}" for c in ("open", "high", "low", "close", "pre_close")) + ", volume long",
    "index_minute": "product_code string, product_name string, trade_day int, trade_time int, "
    + ", ".join(f"{c} {LEVEL}" for c in ("price", "pre_close", "change"))
    + f", gain {PRICE}, amount long, total_amount long",
    "index_eod": "product_code string, product_name string, trade_day int, "
    + ", ".join(f"{c}_price {LEVEL}" for c in ("open", "high", "low", "close", "pre_close"))
    + f", adj_factor {LEVEL}, amount long",
}
KEYS = {
    "minute_last": ("stock_code", "trade_day", "trade_time"),
    "stock_minute_bars": ("stock_code", "trade_day", "trade_time"),
    "stock_eod": ("stock_code", "trade_day"),
    "index_minute": ("product_code", "trade_day", "trade_time"),
    "index_eod": ("product_code", "trade_day"),
}


def in_time(received: Column | str = "received_at") -> Column:
    """Whether a tick came before its minute closed; one on a day that does not exist is never late."""
    minute = event_time("trade_day", minute_of("realtime") * 100000)
    closes = F.timestamp_seconds(F.unix_timestamp(minute) + 60 + CLOSES_AFTER)
    return F.coalesce((F.col(received) if isinstance(received, str) else received) < closes, F.lit(True))


class QuoteStore:
    """The tables under one folder, each partitioned by day and keyed by stock or product."""

    def __init__(self, spark: SparkSession, path: str, products: DataFrame, members: DataFrame, daily: DataFrame):
        self.tables = {
            name: VersionedTable(spark, f"{path.rstrip('/')}/{name}", schema, KEYS[name], F.col("trade_day"))
            for name, schema in SCHEMAS.items()
        }
        self.products, self.members, self.daily = products, members, daily

    def read(self, name: str, as_of: int | None = None) -> DataFrame:
        return self.tables[name].read(as_of)

    def _replace(self, name: str, commit: str, rows: DataFrame) -> int:
        table = self.tables[name]
        return table.upsert(commit, table.differing(rows))

    def add(self, commit: str, last_ticks: DataFrame) -> int:
        """Merge ``minute_last`` rows into all tables and return the version of the bars.

        A commit that was added before changes nothing; one that stopped
        between two tables goes on with those that lack it.
        """
        minutes = self.tables["minute_last"]
        days = last_ticks.select("stock_code", "trade_day").distinct()
        stored = minutes.read().join(days, ["stock_code", "trade_day"], "left_semi")
        merged = B.minute_last(stored.unionByName(last_ticks.select(*minutes.columns)))
        changed = minutes.changes(self._replace("minute_last", commit, merged))

        of_stocks = changed.select("stock_code", "trade_day").distinct()
        last = minutes.read().join(of_stocks, ["stock_code", "trade_day"], "left_semi")
        version = self._replace("stock_minute_bars", commit, B.stock_minute_bars(last))
        self._replace("stock_eod", commit, B.stock_eod(last))

        # A new minute is a new row of every index of the day, so indices are followed by day.
        of_days = changed.select("trade_day").distinct()
        bars, products, members = (
            df.join(F.broadcast(of_days), "trade_day", "left_semi")
            for df in (self.read("stock_minute_bars"), self.products, self.members)
        )
        frame = I.index_minute_frame(bars, products, members, self.daily)
        self._replace("index_minute", commit, I.index_minute(frame))
        self._replace("index_eod", commit, I.index_eod(frame))
        return version

    def corrected_bars(self, version: int) -> DataFrame:
        """Bars that one version changed, beside what was stored before it."""
        table = self.tables["stock_minute_bars"]
        before = table.read(version - 1).select(*table.keys, *[F.col(c).alias(f"first_{c}") for c in ("price", "volume", "amount")])
        return table.changes(version).where(F.col("_change").isin(*WRITTEN)).join(before, table.keys, "left").select(
            *table.keys, "first_price", "price", "first_volume", "volume", "first_amount", "amount", "total_volume"
        )
