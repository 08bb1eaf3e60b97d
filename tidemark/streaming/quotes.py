"""Streaming tick jobs.

``quote_stream``: raw feed lines are parsed with the batch expressions and
unparsable lines go to a quarantine sink. Each micro-batch hands its ticks to a
``foreachBatch`` sink that

1. takes the last tick of each stock minute and gates them by trading day:
   minutes of days whose index reference data is loaded go to the minute store,
   others wait in a pending store and are released once their day's data
   appears (reference data is reloaded only when a batch brings a day not seen
   before);
2. recomputes bars, stock EOD rows, index minutes and index EOD rows for the
   days the batch touched, from the minute store, and replaces exactly those
   day partitions of the output tables.

The minute store merges ticks by key whenever they come. No watermark drops a
tick, so the tables do not depend on how the feed is cut into batches, and the
11:29 and 15:00 minutes need no later tick to close them. Every write is keyed
by batch id or by day partition, so a replay after a restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions.columns import minute_of, stock_symbol, store_key
from tidemark.operators import bars as B
from tidemark.operators import indices as I
from tidemark.operators.feeds import valid_trade_days
from tidemark.operators.quote_store import SCHEMAS
from tidemark.sources import ticks as S
from tidemark.sources.files import write_by_day
from tidemark.streaming.store import KeyedStore, latest_by_key, read_store, run_stream, stream_files, write_batch



def minute_store(spark: SparkSession, path: str) -> KeyedStore:
    """The last tick of each stock minute of a stream, readable by day."""
    return KeyedStore(spark, path, SCHEMAS["minute_last"], B.BAR_KEY, ["realtime", "seq"], part="trade_day")


@dataclass
class QuoteStreamPaths:
    """Folders of one quote-stream deployment."""

    out: str

    def __post_init__(self):
        self.out = self.out.rstrip("/")

    @property
    def checkpoint(self):
        return f"{self.out}/_checkpoint"

    @property
    def quarantine_checkpoint(self):
        return f"{self.out}/_checkpoint_quarantine"

    @property
    def quarantine(self):
        return f"{self.out}/quarantine"

    @property
    def minutes(self):
        return f"{self.out}/minute_store"

    @property
    def pending(self):
        return f"{self.out}/pending_store"

    @property
    def settled(self):
        return f"{self.out}/settled_days"

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"


@dataclass
class ReferenceCache:
    """Which days have index reference data, read again as long as a day that matters has none."""

    spark: SparkSession
    products_path: str
    members_path: str
    daily_path: str
    loaded_days: set = field(default_factory=set)
    valid_days: set = field(default_factory=set)

    def refresh_for(self, days: set) -> None:
        if days <= self.loaded_days:
            return
        products = self.products()
        self.loaded_days = {r[0] for r in products.select("trade_day").distinct().collect()}
        self.valid_days = {r[0] for r in valid_trade_days(products).collect()}

    def products(self) -> DataFrame:
        return self.spark.read.parquet(self.products_path)

    def members(self) -> DataFrame:
        return self.spark.read.parquet(self.members_path)

    def daily(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.daily_path)
            .where(F.col("adjust_type") == 0)
            .select("stock_code", "trade_dt", "close")
        )


def quote_batch_handler(spark: SparkSession, paths: QuoteStreamPaths, ref: ReferenceCache):
    """The ``foreachBatch`` sink of the quote stream.

    Minutes of a day without reference data are held. Once the data has landed,
    the next batch releases the day, or drops it if no product is valid, and
    records that it is settled, so later batches leave its held rows alone.
    """
    minutes = minute_store(spark, paths.minutes)
    minute_schema = StructType.fromDDL(SCHEMAS["minute_last"])
    settled_schema = StructType([StructField("trade_day", IntegerType())])

    def handle(ticks: DataFrame, batch_id: int) -> None:
        updates = B.minute_last(ticks).persist()
        days = {r[0] for r in updates.select("trade_day").distinct().collect()}
        # Only earlier batches count, so a batch that is replayed does the same again.
        earlier = F.col("batch_id") < batch_id
        pending = read_store(spark, paths.pending, minute_schema).where(earlier).drop("batch_id")
        settled = {r[0] for r in read_store(spark, paths.settled, settled_schema).where(earlier).collect()}
        held = {r[0] for r in pending.select("trade_day").distinct().collect()} - settled
        ref.refresh_for(days | held)
        valid, released = sorted(ref.valid_days & days), sorted(ref.valid_days & held)

        ready = updates.where(F.col("trade_day").isin(valid))
        if released:
            ready = ready.unionByName(pending.where(F.col("trade_day").isin(released)))
        minutes.add(ready, batch_id)
        unknown = sorted(days - ref.loaded_days)
        if unknown:
            write_batch(updates.where(F.col("trade_day").isin(unknown)), paths.pending, batch_id)
        if now_settled := sorted(held & ref.loaded_days):
            write_batch(spark.createDataFrame([(d,) for d in now_settled], settled_schema), paths.settled, batch_id)
        updates.unpersist()
        if touched := sorted({*valid, *released}):
            publish_days(spark, paths, ref, touched)

    return handle


def publish_days(spark: SparkSession, paths: QuoteStreamPaths, ref: ReferenceCache, days: list[int]) -> None:
    """Recompute and replace bars, stock EOD, index minutes and index EOD for ``days``."""
    last = minute_store(spark, paths.minutes).read().where(F.col("trade_day").isin(days)).persist()
    bars = B.stock_minute_bars(last).persist()
    write_by_day(bars, paths.table("stock_minute_bars"))
    write_by_day(B.stock_eod(last), paths.table("stock_eod"))
    products = ref.products().where(F.col("trade_day").isin(days))
    members = ref.members().where(F.col("trade_day").isin(days))
    frame = I.index_minute_frame(bars, products, members, ref.daily()).persist()
    write_by_day(I.index_minute(frame), paths.table("index_minute"))
    write_by_day(I.index_eod(frame), paths.table("index_eod"))
    frame.unpersist()
    bars.unpersist()
    last.unpersist()


def start_quote_stream(
    spark: SparkSession,
    feed_path: str,
    products_path: str,
    members_path: str,
    daily_path: str,
    out: str,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start the quote stream and its quarantine sink; returns (paths, [queries])."""
    paths = QuoteStreamPaths(out)
    lines = stream_files(spark, feed_path, max_files).select("seq", "value")
    _, rejects = S.ingest_ticks(lines)
    quarantine = run_stream(
        rejects, lambda df, bid: write_batch(df, paths.quarantine, bid), paths.quarantine_checkpoint,
        output_mode="append", available_now=available_now, name=None,
    )
    ref = ReferenceCache(spark, products_path, members_path, daily_path)
    main = run_stream(S.clean_ticks(lines), quote_batch_handler(spark, paths, ref), paths.checkpoint, "append", available_now)
    return paths, [quarantine, main]


def start_minute_pair_stream(spark: SparkSession, feed_path: str, out: str, available_now: bool = True,
                             max_files: int | None = None):
    """Last tick per stock minute with no validity filter, for pairing with the previous minute; (store, query)."""
    out = out.rstrip("/")
    ticks, _ = S.ingest_ticks(stream_files(spark, feed_path, max_files).select("seq", "value"))
    store = minute_store(spark, f"{out}/minute_store")
    q = run_stream(ticks, lambda df, bid: store.add(B.minute_last(df), bid), f"{out}/_checkpoint", "append", available_now)
    return store, q


QUOTE = "stock_code string, trade_day int, realtime int, seq long, price decimal(18,4), pre_close decimal(18,4)"


def start_quote_cache(spark: SparkSession, feed_path: str, out: str, available_now: bool = True,
                      max_files: int | None = None):
    """Newest valid quote per six-digit field, refreshed by every batch, 30 s apart; (store, query)."""
    out, newest = out.rstrip("/"), ["trade_day", "realtime", "seq"]
    ticks = S.clean_ticks(stream_files(spark, feed_path, max_files).select("seq", "value"))
    quotes = ticks.select(stock_symbol("stock_code").alias("field"), *StructType.fromDDL(QUOTE).fieldNames())
    store = KeyedStore(spark, f"{out}/quote_store", f"field string, {QUOTE}", ["field"], newest)
    q = run_stream(
        quotes, lambda df, bid: store.add(latest_by_key(df, ["field"], newest), bid), f"{out}/_checkpoint", "append", available_now
    )
    return store, q


def quote_entries(quotes: DataFrame) -> DataFrame:
    """(store_key, field, value) with value = code, day, minute, price, pre_close and gain joined by \\x01."""
    p, c = F.col("price"), F.col("pre_close")
    gain = F.when(c == 0, F.lit("0")).otherwise(
        (F.round(F.try_divide(p - c, c), 6) * F.lit(100)).cast("decimal(38,6)").cast("string")
    )
    value = F.concat_ws(
        "\x01",
        F.col("stock_code"),
        F.col("trade_day").cast("string"),
        minute_of("realtime").cast("string"),
        p.cast("decimal(18,4)").cast("string"),
        c.cast("decimal(18,4)").cast("string"),
        gain,
    )
    return quotes.select(store_key().alias("store_key"), "field", value.alias("value"))
