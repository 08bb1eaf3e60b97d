"""Streaming snapshot feed: normalize polled order books, pass fresh quotes, publish messages.

The freshness state is the newest quote instant seen per code. Each
micro-batch reads the state left by the previous batch, decides freshness
within the batch by ``seq`` on top of it, writes the passing rows and their
framed messages, and writes the updated state under its own batch id. A
replayed batch reads the same earlier state and replaces its own output, so
restarts neither drop nor repeat messages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import snapshots as snap
from tidemark.streaming.store import batch_path, run_stream, stream_files, write_batch

_STATE_SCHEMA = "code string, seen long"


def _instant():
    return F.col("date").cast("long") * 1000000 + F.col("time").cast("long")


def _previous_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    try:
        ids = [r[0] for r in spark.read.parquet(path).select("batch_id").distinct().collect() if r[0] < batch_id]
    except AnalysisException:
        ids = []
    if not ids:
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.parquet(batch_path(path, max(ids))).select("code", "seen")


def snapshot_batch_handler(spark: SparkSession, out: str, topic: str):
    out = out.rstrip("/")
    state_path, rows_path, msg_path = f"{out}/state", f"{out}/rows", f"{out}/messages"

    def handle(raw: DataFrame, batch_id: int) -> None:
        norm = snap.normalize_snapshots(raw)
        state = _previous_state(spark, state_path, batch_id)
        w = Window.partitionBy("code").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        with_seen = norm.join(state, "code", "left").withColumn(
            "_seen", F.greatest(F.max(_instant()).over(w), F.col("seen"))
        )
        fresh = with_seen.where(F.col("_seen").isNull() | (_instant() > F.col("_seen"))).drop("_seen", "seen")
        fresh = snap.with_publish_time(fresh).persist()
        write_batch(fresh, rows_path, batch_id)
        write_batch(snap.frame_messages(fresh, topic), msg_path, batch_id)
        new_state = (
            norm.select("code", _instant().alias("seen"))
            .unionByName(state)
            .groupBy("code")
            .agg(F.max("seen").alias("seen"))
        )
        write_batch(new_state, state_path, batch_id)
        fresh.unpersist()

    return handle


def start_snapshot_feed(
    spark: SparkSession, path: str, out: str, topic: str = "quote", available_now: bool = True,
    max_files: int | None = None,
):
    """Start the snapshot feed; returns (folder of published rows, query)."""
    out = out.rstrip("/")
    stream = stream_files(spark, path, max_files)
    q = run_stream(stream, snapshot_batch_handler(spark, out, topic), f"{out}/_checkpoint", "append", available_now)
    return f"{out}/rows", q
