"""Snapshot feed, order-book levels, board scans and visit tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import json_object
from tidemark.operators import snapshots as snap
from tidemark.operators.signals import MAIN_BOARD
from tidemark.operators.visits import with_latest_control
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.sources.topic import FileTopic

SNAPSHOT_COLUMNS = (
    "seq", "code", "name", "price", "open", "high", "low", "pre_close", "volume", "amount", "change",
    "buy", "buy_volume", "sell", "sell_volume", "date", "time", "current_time",
)


def snapshot_feed(spark: SparkSession, root: str) -> DataFrame:
    """Fresh, normalized snapshots stamped with their publishing time."""
    raw = read_table(spark, root, "quote_snapshots")
    return snap.with_publish_time(snap.fresh_snapshots(snap.normalize_snapshots(raw))).select(*SNAPSHOT_COLUMNS)


def snapshot_messages(
    spark: SparkSession, root: str, topic: str | None = None, current_time: str = "2025-05-16 15:00:00.000000"
) -> DataFrame:
    """Publish the snapshot feed as ticker messages, in seq order, to a topic in shared files, and return them."""
    feed = snapshot_feed(spark, root).withColumn("current_time", F.lit(current_time))
    fields = feed.drop("seq").schema
    messages = feed.select("seq", F.concat(F.lit("ticker\x01"), json_object(fields)).alias("message"))
    published = messages.select("seq", F.lit("ticker").alias("msg_key"), F.col("message").alias("msg_value"))
    FileTopic(spark, topic or run_folder(spark, "snapshot-topic")).publish(published)
    return messages


def book_levels_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return snap.book_levels(read_table(spark, root, "quote_snapshots"))


def board_scan(spark: SparkSession, root: str) -> DataFrame:
    listings = read_table(spark, root, "listings", ["ts_code", "name", "market"])
    raw = read_table(spark, root, "quote_snapshots", ["seq", "code", "now", "close"])
    return snap.board_scan(listings, raw, MAIN_BOARD)


def visits_with_latest_control(spark: SparkSession, root: str) -> DataFrame:
    return with_latest_control(read_table(spark, root, "visit_log"))


# Reference SQL (DuckDB); the tests compare the jobs above with these statements.

BOOK_LEVELS_UNPIVOT_SQL = """
SELECT seq, code, side, CAST(level AS INTEGER) AS level, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, volume FROM (
  SELECT seq, code, 'bid' AS side, 1 AS level, bid1 AS price, bid1_volume AS volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'bid', 2, bid2, bid2_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'bid', 3, bid3, bid3_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'bid', 4, bid4, bid4_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'bid', 5, bid5, bid5_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'ask', 1, ask1, ask1_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'ask', 2, ask2, ask2_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'ask', 3, ask3, ask3_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'ask', 4, ask4, ask4_volume FROM quote_snapshots
  UNION ALL SELECT seq, code, 'ask', 5, ask5, ask5_volume FROM quote_snapshots
)
"""

BOARD_SCAN_SQL = """
WITH u AS (SELECT ts_code, min(name) AS name FROM listings WHERE market = '主板' GROUP BY ts_code),
q AS (
  SELECT right(code, 6) || '.' || upper(left(code, 2)) AS ts_code,
         arg_max(CASE WHEN isnan(now) THEN NULL ELSE now END, seq) AS now,
         arg_max(CASE WHEN isnan(close) THEN NULL ELSE close END, seq) AS pre_close
  FROM quote_snapshots GROUP BY 1
)
SELECT u.ts_code, u.name, q.now, q.pre_close,
       CASE WHEN q.pre_close <> 0 THEN (q.now - q.pre_close) / q.pre_close * 100 END AS gain
FROM u LEFT JOIN q USING (ts_code)
"""

VISITS_WITH_LATEST_CONTROL_SQL = """
SELECT v.event_id, v.user_name, v.region, v.event_ms,
       (SELECT c.region FROM visit_log c WHERE c.kind = 'control' AND c.event_ms <= v.event_ms
        ORDER BY c.event_ms DESC, c.event_id DESC LIMIT 1) AS control
FROM visit_log v WHERE v.kind = 'visit'
"""
