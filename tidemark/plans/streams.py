"""Streaming jobs run to completion over a data folder.

Each job starts its stream with an ``availableNow`` trigger into a fresh run
folder under the shared checkpoint root, waits until the landed data is
drained, and returns the job's current result read back from its sink. On a
cluster the same ``start_*`` functions run continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.bars import with_previous_bar
from tidemark.operators.indices import INDEX_MINUTE_COLUMNS
from tidemark.session import run_folder, table_path
from tidemark.streaming import quotes as QS
from tidemark.streaming import visits as VS


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _quote_tables(spark: SparkSession, root: str, out: str | None) -> QS.QuoteStreamPaths:
    """Run the streaming quote job over the landed feed; returns where its tables are."""
    names = ("tick_feed", "index_products", "index_members", "daily_bars")
    paths, queries = QS.start_quote_stream(
        spark, *[table_path(root, name) for name in names], out or run_folder(spark, "quote_stream")
    )
    _wait(*queries)
    return paths


def quote_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock minute bars written by the streaming quote job (EOD and index tables beside them)."""
    return spark.read.parquet(_quote_tables(spark, root, out).table("stock_minute_bars")).select(
        "stock_code", "trade_day", "trade_time", "real_time", "price", "pre_close", "change", "gain",
        "volume", "total_volume", "amount", "total_amount",
    )


def stock_eod_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stock end-of-day table as the streaming quote job leaves it."""
    return spark.read.parquet(_quote_tables(spark, root, out).table("stock_eod")).select(
        "stock_code", "trade_day", "open_price", "high_price", "low_price", "close_price", "pre_close_price", "volume"
    )


def index_minute_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index minute table as the streaming quote job leaves it."""
    return spark.read.parquet(_quote_tables(spark, root, out).table("index_minute")).select(*INDEX_MINUTE_COLUMNS)


def minute_pair_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each stock minute's last tick paired with the same stock's previous minute that day, from a stream."""
    out = out or run_folder(spark, "minute_pair_stream")
    store, q = QS.start_minute_pair_stream(spark, table_path(root, "tick_feed"), out)
    _wait(q)
    return with_previous_bar(store.read())


def realtime_quote_cache(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "realtime_quote_cache")
    store, q = QS.start_quote_cache(spark, table_path(root, "tick_feed"), out)
    _wait(q)
    return QS.quote_entries(store.read())


def stream_latest_visit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_latest_visit")
    store, q = VS.start_latest_visit(spark, table_path(root, "visit_log"), out)
    _wait(q)
    return store.read()


def stream_running_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_running_count")
    store, q = VS.start_running_count(spark, table_path(root, "visit_log"), out)
    _wait(q)
    return store.read()


def stream_latest_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_latest_by_key")
    store, q = VS.start_latest_by_key(spark, table_path(root, "visit_log"), out)
    _wait(q)
    return store.read()
