"""Streaming jobs over the visit log.

Each job keeps one row per key in a ``KeyedStore``. Newest rows are taken within
the batch and merged by the store, so no visit is too late to count; only the
running count needs Spark's state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import visit_time
from tidemark.streaming.store import KeyedStore, latest_by_key, run_stream, stream_files


def _visits(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return stream_files(spark, path, max_files).where(F.col("kind") == "visit")


def _start(stream: DataFrame, store: KeyedStore, available_now: bool, mode: str = "append",
           reduce: Callable[[DataFrame], DataFrame] | None = None):
    """Feed ``stream`` into ``store``, each batch first reduced to one row per key; (store, query)."""
    reduce = reduce or (lambda batch: latest_by_key(batch, store.keys, store.order))
    return store, run_stream(
        stream, lambda b, bid: store.add(reduce(b), bid), f"{store.path}/_checkpoint", mode, available_now
    )


def start_latest_visit(spark: SparkSession, path: str, out: str, available_now: bool = True, max_files: int | None = None):
    """Latest visit per region in one-minute tumbling event-time windows."""
    v = _visits(spark, path, max_files).where(F.col("region").isNotNull()).withColumn("event_time", visit_time("visit_time"))
    window = F.window("event_time", "1 minute")
    v = v.select("region", window.start.alias("window_start"), window.end.alias("window_end"), "event_time", "user_name", "event_id")
    schema = (
        "region string, window_start timestamp, window_end timestamp, event_time timestamp, user_name string, event_id long"
    )
    return _start(v, KeyedStore(spark, out, schema, ["region", "window_start"], ["event_time", "event_id"]), available_now)


def start_running_count(spark: SparkSession, path: str, out: str, available_now: bool = True, max_files: int | None = None):
    """Running count of visits per user; each batch emits the counts that changed."""
    v = _visits(spark, path, max_files).where(F.col("user_name").isNotNull())
    counts = v.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    store = KeyedStore(spark, out, "user_name string, cnt long", ["user_name"], ["cnt"])
    return _start(counts, store, available_now, "update", reduce=lambda changed: changed)


def start_latest_by_key(spark: SparkSession, path: str, out: str, available_now: bool = True, max_files: int | None = None):
    """Newest record of each user by arrival order, unwindowed."""
    v = _visits(spark, path, max_files).where(F.col("user_name").isNotNull())
    schema = "user_name string, event_id long, region string, event_ms long"
    return _start(v, KeyedStore(spark, out, schema, ["user_name"], ["event_id"]), available_now)
