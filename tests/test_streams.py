"""Streaming jobs must leave the same result as the batch jobs, also across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.feeds import valid_trade_days
from tidemark.plans import quotes, streams
from tidemark.streaming import quotes as QS
from tidemark.streaming import visits as VS
from tidemark.streaming.store import KeyedStore


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_quote_stream_equals_batch(spark, data_dir):
    root = _root(data_dir)
    out = tempfile.mkdtemp(prefix="quote-stream-")
    got = streams.quote_stream(spark, root, out)
    valid = valid_trade_days(spark.read.parquet(f"{root}/index_products.parquet"))
    expected = quotes.stock_minute_bars(spark, root).join(valid, "trade_day", "left_semi").select(*got.columns)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
    # The side tables written by the stream equal the batch jobs over the gated days.
    for name, job in (("stock_eod", quotes.stock_eod), ("index_minute", quotes.index_minute), ("index_eod", quotes.index_eod)):
        batch = job(spark, root).join(valid, "trade_day", "left_semi")
        table = spark.read.parquet(f"{out}/{name}").select(*batch.columns)
        assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0, name


def test_quote_stream_restarts_without_loss_or_duplicates(spark, data_dir):
    root = _root(data_dir)
    feed = spark.read.parquet(f"{root}/tick_feed.parquet")
    day = F.get(F.split("value", "\x01"), 7)
    landing = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="quote-stream-")
    feed.where(day <= "20250513").coalesce(1).write.mode("append").parquet(landing)
    args = (f"{root}/index_products.parquet", f"{root}/index_members.parquet", f"{root}/daily_bars.parquet", out)
    paths, qs = QS.start_quote_stream(spark, landing, *args)
    for q in qs:
        q.awaitTermination()
    # More of the feed lands; the job restarts from its checkpoint.
    feed.where((day > "20250513") | day.isNull()).coalesce(1).write.mode("append").parquet(landing)
    paths, qs = QS.start_quote_stream(spark, landing, *args)
    for q in qs:
        q.awaitTermination()
    got = spark.read.parquet(paths.table("stock_minute_bars")).select(
        "stock_code", "trade_day", "trade_time", "price", "volume", "total_volume", "amount", "total_amount")
    valid = valid_trade_days(spark.read.parquet(f"{root}/index_products.parquet"))
    expected = quotes.stock_minute_bars(spark, root).join(valid, "trade_day", "left_semi").select(*got.columns)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
    eod = spark.read.parquet(paths.table("stock_eod"))
    assert eod.count() == quotes.stock_eod(spark, root).join(valid, "trade_day", "left_semi").count()


def test_visit_streams_equal_batch(spark, data_dir):
    root = _root(data_dir)
    visits = spark.read.parquet(f"{root}/visit_log.parquet").where("kind = 'visit' AND user_name IS NOT NULL")
    counts = {r.user_name: r.cnt for r in streams.stream_running_count(spark, root).collect()}
    assert counts == {r.user_name: r["count"] for r in visits.groupBy("user_name").count().collect()}
    latest = {r.user_name: r.event_id for r in streams.stream_latest_by_key(spark, root).collect()}
    assert latest == {r.user_name: r.m for r in visits.groupBy("user_name").agg(F.max("event_id").alias("m")).collect()}


def test_latest_visit_windows(spark, data_dir):
    root = _root(data_dir)
    got = streams.stream_latest_visit(spark, root)
    v = spark.read.parquet(f"{root}/visit_log.parquet").where("kind = 'visit' AND region IS NOT NULL")
    newest = {}
    for r in v.select("region", "user_name", "event_id", VS.visit_time("visit_time").cast("long").alias("t")).collect():
        key = r.region, r.t // 60 * 60
        newest[key] = max(newest.get(key, (-1, -1, None)), (r.t, r.event_id, r.user_name))
    seconds = [F.col(c).cast("long") for c in ("window_start", "window_end", "event_time")]
    assert sorted(map(tuple, got.select("region", *seconds, "event_id", "user_name").collect()), key=str) == sorted(
        ((region, w, w + 60, *best) for (region, w), best in newest.items()), key=str)


def _cut(df, by, pieces):
    """Land the rows as files of mixed times, the last piece first, and return their folder."""
    landing = tempfile.mkdtemp(prefix="cut-")
    for piece in reversed(range(pieces)):
        df.where(F.pmod(F.xxhash64(by), F.lit(pieces)) == piece).coalesce(1).write.mode("append").parquet(landing)
    return landing


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_tables_do_not_depend_on_how_the_feed_is_cut(spark, data_dir):
    root = _root(data_dir)
    landing, out = _cut(spark.read.parquet(f"{root}/tick_feed.parquet"), "seq", 3), tempfile.mkdtemp(prefix="quote-stream-")
    reference = [f"{root}/{name}.parquet" for name in ("index_products", "index_members", "daily_bars")]
    paths, queries = QS.start_quote_stream(spark, landing, *reference, out, max_files=1)
    for q in queries:
        q.awaitTermination()
    valid = valid_trade_days(spark.read.parquet(reference[0]))
    for name, job in (("stock_minute_bars", quotes.stock_minute_bars), ("index_minute", quotes.index_minute)):
        batch = job(spark, root).join(valid, "trade_day", "left_semi")
        assert _same(batch, spark.read.parquet(paths.table(name))), name

    visits = _cut(spark.read.parquet(f"{root}/visit_log.parquet"), "event_id", 3)
    store, q = VS.start_latest_visit(spark, visits, tempfile.mkdtemp(prefix="visits-"), max_files=1)
    q.awaitTermination()
    assert _same(store.read(), streams.stream_latest_visit(spark, root))


def test_keyed_store_keeps_one_row_per_key_and_survives_replays(spark):
    path, newest = tempfile.mkdtemp(prefix="store-"), {}
    store = KeyedStore(spark, path, "k string, day int, n long", ["k", "day"], ["n"], part="day", every=2)
    assert store.read().isEmpty()
    for batch in range(9):
        rows = [(f"k{i}", i % 2, (batch * 7 + i * 5) % 11) for i in range(4)] if batch != 5 else []
        newest |= {r[:2]: max(r[2], newest.get(r[:2], 0)) for r in rows}
        for _ in range(1 + (batch in (3, 4))):  # two batches are replayed
            store.add(spark.createDataFrame(rows, "k string, day int, n long"), batch)
        assert {(r.k, r.day): r.n for r in store.read().collect()} == newest
    # Room for four batches and two merges, however many batches there were.
    assert sorted(os.listdir(f"{path}/recent")) == [f"slot={i}" for i in range(4)]
    assert sorted(os.listdir(f"{path}/merged")) == ["slot=0", "slot=1"]


def test_snapshot_feed_stream_keeps_state_across_restarts(spark, data_dir):
    from tidemark.plans import feeds
    from tidemark.streaming import snapshots as SS

    root = _root(data_dir)
    raw = spark.read.parquet(f"{root}/quote_snapshots.parquet")
    landing = tempfile.mkdtemp(prefix="snaps-")
    out = tempfile.mkdtemp(prefix="snap-feed-")
    cut = raw.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq) AS s").first().s
    raw.where(F.col("seq") <= cut).coalesce(1).write.mode("append").parquet(landing)
    rows, q = SS.start_snapshot_feed(spark, landing, out)
    q.awaitTermination()
    raw.where(F.col("seq") > cut).coalesce(1).write.mode("append").parquet(landing)
    rows, q = SS.start_snapshot_feed(spark, landing, out)
    q.awaitTermination()
    got = spark.read.parquet(rows).drop("batch_id", "current_time")
    expected = feeds.snapshot_feed(spark, root).drop("current_time").select(*got.columns)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_quote_cache_and_minute_pair_stream_equal_batch(spark, data_dir):
    from tidemark.functions.columns import stock_symbol
    from tidemark.operators import bars as B
    from tidemark.sources import ticks as S
    from tidemark.streaming.store import latest_by_key

    root = _root(data_dir)
    cache = streams.realtime_quote_cache(spark, root)
    ticks = quotes.clean_ticks(spark, root).withColumn("field", stock_symbol("stock_code"))
    newest = latest_by_key(
        ticks.select("field", "stock_code", "trade_day", "realtime", "seq", "price", "pre_close"),
        ["field"], ["trade_day", "realtime", "seq"],
    )
    expected = QS.quote_entries(newest)
    assert cache.exceptAll(expected).count() == 0 and expected.exceptAll(cache).count() == 0

    pairs = streams.minute_pair_stream(spark, root)
    parsed, _ = S.ingest_ticks(spark.read.parquet(f"{root}/tick_feed.parquet").select("seq", "value"))
    batch = B.with_previous_bar(B.minute_last(parsed)).select(*pairs.columns)
    assert pairs.exceptAll(batch).count() == 0 and batch.exceptAll(pairs).count() == 0
