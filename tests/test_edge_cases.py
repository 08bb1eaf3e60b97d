"""Rare inputs: late reference data, odd clock times, other session time zones, NULL controls, partial reloads."""

from __future__ import annotations

import datetime
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time, visit_time
from tidemark.operators import bars as B
from tidemark.operators import indicators as N
from tidemark.operators.adjustment import adjusted_prices
from tidemark.operators.signals import macd_cross_signals_from_reports
from tidemark.operators.snapshots import frame_messages
from tidemark.operators.visits import with_latest_control
from tidemark.sources import ticks as S
from tidemark.sources.files import upsert_by_day
from tidemark.streaming import quotes as QS

DAY = 20250513


def test_held_day_is_released_once_when_its_reference_data_lands(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    day = F.get(F.split("value", "\x01"), 7)
    feed = spark.read.parquet(f"{root}/tick_feed.parquet").where(day.isin(str(DAY), str(DAY + 1))).persist()
    products = spark.read.parquet(f"{root}/index_products.parquet")
    landing, reference, out = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "reference-", "quotes-"))

    def run():
        paths, queries = QS.start_quote_stream(
            spark, landing, reference, f"{root}/index_members.parquet", f"{root}/daily_bars.parquet", out
        )
        for q in queries:
            q.awaitTermination()
        return paths

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)

    products.where(F.col("trade_day") == DAY - 1).write.mode("append").parquet(reference)
    mine = feed.where(day == str(DAY))
    # The afternoon lands first: no tick is too late to count.
    morning = F.get(F.split("value", "\x01"), 3).cast("long") < 120000000
    land(mine.where(~morning | morning.isNull()))
    paths = run()
    assert not os.path.exists(paths.table("stock_minute_bars"))
    products.where(F.col("trade_day") == DAY).write.mode("append").parquet(reference)
    land(mine.where(morning))
    run()
    folder = f"{paths.table('stock_minute_bars')}/trade_day={DAY}"
    files = set(os.listdir(folder))
    expected = B.stock_minute_bars(B.minute_last(S.clean_ticks(mine)))
    got = spark.read.parquet(paths.table("stock_minute_bars")).select(*expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    # A batch of another day leaves the released day's files as they are.
    products.where(F.col("trade_day") == DAY + 1).write.mode("append").parquet(reference)
    land(feed.where(day == str(DAY + 1)))
    run()
    assert set(os.listdir(folder)) == files
    feed.unpersist()


def test_second_sixty_runs_into_the_next_minute(spark):
    row = spark.range(1).select(
        event_time(F.lit(20250513), F.lit(93060500)).alias("late"), event_time(F.lit(20250231), F.lit(93000000)).alias("none")
    )
    assert row.select(F.unix_millis("late")).first()[0] == 1747099860500
    assert row.first()["none"] is None


def test_visit_time_does_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seconds = spark.range(1).select(F.unix_seconds(visit_time(F.lit("2025-05-12 09:00:00")))).first()[0]
            assert seconds == int(datetime.datetime(2025, 5, 12, 1, tzinfo=datetime.UTC).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_newest_control_counts_even_if_its_value_is_null(spark):
    events = spark.createDataFrame(
        [(1, "control", None, "on", 0), (2, "control", None, None, 60_000), (3, "visit", "a", "x", 60_500), (4, "visit", "a", "x", 10)],
        "event_id long, kind string, user_name string, region string, event_ms long",
    )
    got = {r.event_id: r.control for r in with_latest_control(events).collect()}
    assert got == {3: None, 4: "on"}


def test_cross_after_the_last_day_gives_no_signal(spark):
    holdings = spark.createDataFrame(
        [("f1", "20250101", "20241231", "600001.SH", 1.0, 1.0, 1.0)],
        "fund_code string, ann_date string, end_date string, symbol string, mkv double, amount double, stk_mkv_ratio double",
    )
    listings = spark.createDataFrame([("600001.SH", "20100101", None)], "ts_code string, list_date string, delist_date string")
    days = spark.createDataFrame([(20250102,), (20250103,), (20250106,)], "trade_dt int")
    metrics = spark.createDataFrame(
        [("600001", 20250102, 1.0, 1.0), ("600001", 20250106, 1.0, -1.0)],
        "stock_code string, trade_dt int, hist_s250 double, hist_prev_s250 double",
    )
    assert macd_cross_signals_from_reports(holdings, listings, days, metrics, 20250101, 20250103).isEmpty()
    later = macd_cross_signals_from_reports(holdings, listings, days, metrics, 20250101, 20250106).collect()
    assert [(r.trade_dt, r.direction) for r in later] == [(20250106, "up")]


def test_messages_keep_null_fields(spark):
    row = frame_messages(spark.sql("SELECT 1 AS a, CAST(NULL AS int) AS b"), "t").first()[0]
    assert row == 't\x01{"a":1,"b":null}'


def test_upsert_by_day_leaves_other_stocks_and_days(spark):
    path = f"{tempfile.mkdtemp(prefix='upsert-')}/bars"
    schema = "stock_code string, trade_day int, price int"
    upsert_by_day(spark.createDataFrame([("A", 1, 10), ("B", 1, 20), ("A", 2, 30)], schema), path, ["stock_code", "trade_day"])
    upsert_by_day(spark.createDataFrame([("A", 1, 11)], schema), path, ["stock_code", "trade_day"])
    got = {(r.stock_code, r.trade_day, r.price) for r in spark.read.parquet(path).collect()}
    assert got == {("A", 1, 11), ("B", 1, 20), ("A", 2, 30)}


def test_recursive_indicators_against_plain_recursion():
    close = 10 + np.random.default_rng(3).normal(0, 1, 120).cumsum() * 0.1
    e = close[0]
    for value in close[1:]:
        e += 2 / 13 * (value - e)
    assert np.isclose(N.ema(close, 12)[-1], e)
    step = np.diff(close)
    up, down = np.maximum(step[:14], 0).mean(), np.maximum(-step[:14], 0).mean()
    for value in step[14:]:
        up, down = (up * 13 + max(value, 0)) / 14, (down * 13 + max(-value, 0)) / 14
    assert np.isclose(N.wilder_rsi(close, 14)[-1], 100 * up / (up + down))
    quick, slow = close[14:26].mean(), close[:26].mean()
    line = [quick - slow]
    for value in close[26:]:
        quick, slow = quick + 2 / 13 * (value - quick), slow + 2 / 27 * (value - slow)
        line.append(quick - slow)
    signal = np.mean(line[:9])
    for value in line[9:]:
        signal += 0.2 * (value - signal)
    macd, trigger, gap = N.macd_mean_seeded(close)
    assert np.allclose([macd[-1], trigger[-1], gap[-1]], [line[-1], signal, line[-1] - signal])


def test_adjusted_prices_hide_a_split(spark):
    """A two-for-one split before the third day."""
    rows = [("A", d, 0, c, p) for d, c, p in ((1, 10.0, 9.0), (2, 12.0, 10.0), (3, 6.6, 6.0), (4, 7.0, 6.6))]
    daily = spark.createDataFrame(rows, "stock_code string, trade_dt int, adjust_type int, close double, pre_close double")
    for name in ("open", "high", "low"):
        daily = daily.withColumn(name, F.col("close"))
    got = {(r.adjust_type, r.trade_dt): r for r in adjusted_prices(daily).collect()}
    assert np.allclose([got[1, d].close for d in (1, 2, 3, 4)], [5, 6, 6.6, 7])
    assert np.allclose([got[2, d].close for d in (1, 2, 3, 4)], [10, 12, 13.2, 14])
    assert all(np.isclose(got[k, d].pre_close, got[k, d - 1].close) for k in (1, 2) for d in (2, 3, 4))
