"""Small hand-built cases with hand-worked answers."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tidemark.functions.columns import month_span
from tidemark.operators import audit, indicators, keyed, relational, text
from tidemark.operators import bars as B
from tidemark.operators import indices as I
from tidemark.sources import ticks as S

DAY = 20250512
A, B_CODE = "600001.SH", "000002.SZ"


def _line(stock, realtime, state, price, volume, amount, pre_close, day=DAY, extra=""):
    """A made-up raw tick line in the feed layout (prices are yuan x 10,000)."""
    f = [""] * 21
    f[0], f[1], f[2] = "QT", "SH", "1"
    f[3], f[4], f[5], f[6] = str(realtime), stock, "name", "T"
    f[7], f[8] = str(day), str(state)
    p = str(int(round(price * 10000)))
    pc = str(int(round(pre_close * 10000)))
    f[9], f[10], f[11], f[12], f[13] = pc, p, p, p, p
    f[19], f[20] = str(volume), str(amount)
    for i in (14, 15, 16, 17, 18):
        f[i] = "0"
    return "\x01".join(f) + extra


def _golden_lines(spark):
    rows = [
        (1, _line(A, 92500000, 1, 10.1, 100, 1010, 10)),
        (2, _line(A, 92700000, 1, 10.5, 100, 1010, 10)),
        (3, _line(A, 93050000, 1, 10.3, 300, 3060, 10)),
        (4, _line(A, 93010000, 1, 10.2, 200, 2030, 10)),
        (5, _line(B_CODE, 93030000, 1, 19.0, 50, 950, 20)),
        (6, _line(B_CODE, 93030000, 1, 19.5, 60, 1145, 20)),
        (7, _line(A, 93105000, 1, 0, 300, 3060, 10)),
        (8, _line(B_CODE, 93120000, 1, 21.0, 100, 1985, 20)),
        (9, _line(B_CODE, 93140000, 0, 99, 100, 1985, 20)),
        (10, _line(A, 150000000, 1, 9.9, 500, 5040, 10, extra="\x01trailing" * 50)),
        # Made-up malformed lines: too few fields, a non-numeric price, an empty line.
        (11, "QT\x01SH\x01short"),
        (12, _line(A, 93200000, 1, 10, 1, 1, 10).replace("\x01100000\x01", "\x01--\x01", 1)),
        (13, ""),
    ]
    return spark.createDataFrame(rows, "seq long, value string")


def test_tick_golden_bars(spark):
    lines = _golden_lines(spark)
    ticks, rejects = S.ingest_ticks(lines)
    assert sorted(r.seq for r in rejects.collect()) == [11, 12, 13]
    bars = B.stock_minute_bars(B.minute_last(S.valid_ticks(ticks)))
    got = {
        (r.stock_code, r.trade_time): (float(r.price), float(r.gain), float(r.change), r.volume, r.amount)
        for r in bars.collect()
    }
    assert got == {
        (A, 925): (10.1, 0.01, 0.1, 100, 1010),
        (A, 930): (10.3, 0.03, 0.3, 200, 2050),
        (A, 1500): (9.9, -0.01, -0.1, 200, 1980),
        (B_CODE, 930): (19.5, -0.025, -0.5, 60, 1145),
        (B_CODE, 931): (21.0, 0.05, 1.0, 40, 840),
    }
    eod = {r.stock_code: float(r.close_price) for r in B.stock_eod(S.valid_ticks(ticks)).collect()}
    assert eod == {A: 9.9, B_CODE: 21.0}


def test_index_golden(spark):
    ticks, _ = S.ingest_ticks(_golden_lines(spark))
    bars = B.stock_minute_bars(B.minute_last(S.valid_ticks(ticks)))
    products = spark.createDataFrame(
        [(DAY, "IDX", "Golden", Decimal("2000.0000"), Decimal("1000.0000000"), 1)],
        "trade_day int, product_code string, product_name string, divisor decimal(22,4), "
        "close_price decimal(20,7), valid short",
    )
    members = spark.createDataFrame([(DAY, "IDX", A, 100), (DAY, "IDX", B_CODE, 50)],
                                    "trade_day int, product_code string, stock_code string, adj_share int")
    daily = spark.createDataFrame([("600001", 20250509, Decimal("10.00")), ("000002", 20250509, Decimal("20.00"))],
                                  "stock_code string, trade_dt int, close decimal(10,2)")
    frame = I.index_minute_frame(bars, products, members, daily)
    got = {
        r.trade_time: (float(r.price), float(r.gain), r.amount, r.total_amount)
        for r in I.index_minute(frame).collect()
    }
    assert got == {
        925: (1005.0, 0.005, 1010, 1010),
        930: (1002.5, 0.0025, 3195, 4205),
        931: (1040.0, 0.04, 840, 5045),
        1500: (1020.0, 0.02, 1980, 7025),
    }
    eod = I.index_eod(frame).collect()[0]
    assert [float(eod.open_price), float(eod.high_price), float(eod.low_price), float(eod.close_price)] == [
        1005.0, 1040.0, 1002.5, 1020.0]
    assert eod.amount == 7025
    breadth = {r.trade_time: (r.rising, r.falling, r.flat) for r in I.index_breadth(frame).collect()}
    assert breadth == {925: (1, 0, 1), 930: (1, 1, 0), 931: (2, 0, 0), 1500: (1, 1, 0)}


def test_indicator_golden():
    close = np.array([10.0, 11, 12, 11, 13])
    dif, dem, macd = indicators.macd(close)
    np.testing.assert_allclose(dif, [0, 0.079772, 0.221135, 0.249597, 0.428596], atol=1e-6)
    np.testing.assert_allclose(dem, [0, 0.015954, 0.056990, 0.095512, 0.162128], atol=1e-6)
    np.testing.assert_allclose(macd, [0, 0.127635, 0.328288, 0.308170, 0.532934], atol=1e-6)
    rsi = indicators.wilder_rsi(close, 3)
    np.testing.assert_allclose(rsi[3:], [66.666667, 83.333333], atol=1e-6)
    assert np.isnan(rsi[:3]).all()
    atr = indicators.wilder_atr(close + 1, close - 1, close, 3)
    np.testing.assert_allclose(atr[3:], [2, 2.333333], atol=1e-6)


def test_cci_golden(spark):
    rows = [("X", 20240101 + i, Decimal(c + 1), Decimal(c - 1), Decimal(c)) for i, c in enumerate([10, 11, 12, 11, 13])]
    df = spark.createDataFrame(rows, "stock_code string, trade_dt int, high decimal(10,2), low decimal(10,2), close decimal(10,2)")
    got = [r.cci3 for r in indicators.cci(df, 3, "cci3").orderBy("trade_dt").collect()]
    assert got[:2] == [None, None]
    np.testing.assert_allclose(got[2:], [100, -50, 100], atol=1e-9)


def test_pct_rank_example(spark):
    df = spark.createDataFrame([(1, None), (1, 10.0), (1, 20.0), (1, 20.0), (1, 30.0)], "d int, v double")
    got = sorted((r.v, r.pct_rank) for r in indicators.pct_rank(df, "v", "d").collect() if r.v is not None)
    assert got == [(10.0, 0.25), (20.0, 0.625), (20.0, 0.625), (30.0, 1.0)]


def test_sliced_indicators_equal_brute_force():
    rng = np.random.default_rng(7)
    n = 320
    c = 100 + np.cumsum(rng.normal(0, 1, n)).round(2)
    h, lo = c + 1, c - 1
    import pandas as pd

    pdf = pd.DataFrame({"stock_code": "X", "trade_dt": np.arange(n), "_c": c, "_h": h, "_l": lo})
    m = indicators.series_metrics(pdf, ["rsi60_s250", "rsi_rank_s250", "hist_s250", "hist_prev_s250"])
    for t in (10, 100, 249, 250, 319):
        s = slice(max(0, t - 249), t + 1)
        r = indicators.wilder_rsi(c[s], 60)
        _, _, hist = indicators.macd_mean_seeded(c[s])
        exp = [r[-1], hist[-1], hist[-2]]
        got = [m.rsi60_s250[t], m.hist_s250[t], m.hist_prev_s250[t]]
        np.testing.assert_allclose(got, exp, equal_nan=True)
        vals = r[~np.isnan(r)]
        if len(vals):
            rank = ((vals < r[-1]).sum() + ((vals == r[-1]).sum() + 1) / 2) / len(vals)
            assert abs(m.rsi_rank_s250[t] - rank) < 1e-12


def test_month_span(spark):
    row = spark.range(1).select(month_span(F.lit(20110331), F.lit(20220930)).alias("m")).first()
    assert row.m == 139


def test_conditional_sum_is_null_on_empty(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20)], "name string, age int")
    row = audit.conditional_sum(df, F.col("age") > 100, F.col("age") > 0).first()
    assert row.hits is None and row.rows_in_range == 0


def test_unpivot_pairs_keeps_types_and_nulls(spark):
    df = spark.createDataFrame([("x", 1, 2, 3, None), ("y", 5, 6, 7, 8)], "name string, vn1 int, vn2 int, vb1 int, vb2 int")
    out = relational.unpivot_pairs(df, ["name"], {"n": ["vn1", "vn2"], "b": ["vb1", "vb2"]}, ["v1", "v2"])
    rows = sorted(out.collect())
    assert len(rows) == 4
    assert ("x", "b", 3, None) in [tuple(r) for r in rows]


def test_top_days_per_month(spark):
    rows = [("T", 20221024, 39), ("T", 20221024, 12), ("T", 20221025, 31), ("T", 20221026, 20),
            ("T", 20221121, 33), ("T", 20221123, 12)]
    df = spark.createDataFrame(rows, "stock_code string, trade_dt int, high int")
    got = [(r.trade_dt, r.high) for r in relational.top_days_per_month(df).orderBy("month", "rank").collect()]
    assert got == [(20221024, 39), (20221025, 31), (20221121, 33), (20221123, 12)]


def test_word_counts(spark):
    # Made-up text with tabs, repeated spaces and a trailing newline.
    df = spark.createDataFrame([("a b\tb  c\n",), ("C c",), (None,)], "text string")
    wc = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert wc == {"a": 1, "b": 2, "c": 2, "C": 1}
    single = {r.word: r.cnt for r in text.word_count_single_space(df).collect()}
    assert single == {"a": 1, "b\tb": 1, "": 1, "c\n": 1, "C": 1, "c": 1}


def test_line_pairs_and_positions(spark):
    # Made-up lines: trailing spaces, a leading space, a single word and a carriage return.
    df = spark.createDataFrame([("b 2\na 1 x\nsolo\n a\nz   \nk \r",)], "text string")
    pairs = text.with_position(text.line_pairs(df), ["key", "value"]).collect()
    assert [(r.pos, r.key, r.value) for r in pairs] == [(1, "", "a"), (2, "a", "1"), (3, "b", "2"), (4, "k", "\r")]


def _changes(spark):
    # A made-up change log: four commits with repeats, a partition move, deletes and an overwrite.
    rows = [
        (1, "ann", 30, "sh", "2025-01-01", "insert", "c1"),
        (2, "bob", 31, "sh", "2025-01-01", "insert", "c1"),
        (2, "bob", 35, "sh", "2025-01-02", "insert", "c1"),
        (3, "cat", 40, "bj", "2025-01-01", "insert", "c1"),
        (1, "ann", 32, "sh", "2025-01-01", "upsert", "c2"),
        (3, "cat", 41, "gz", "2025-01-03", "upsert", "c2"),
        (2, None, None, "bj", "2025-01-03", "delete", "c3"),
        (1, None, None, "sh", "2025-01-04", "delete", "c3"),
        (4, "dan", 50, "bj", "2025-01-05", "insert_overwrite", "c4"),
    ]
    return spark.createDataFrame(rows, "id long, name string, age long, loc string, data_dt string, op string, commit_time string")


def test_keyed_replays(spark):
    ch = _changes(spark)
    first = {r.id: r.age for r in keyed.first_commit(ch).collect()}
    assert first == {1: 30, 2: 35, 3: 40}
    up = {r.id: (r.loc, r._commit) for r in keyed.replay_upsert(ch).collect()}
    # A delete removes the key whatever partition it names.
    assert up == {3: ("gz", "c2"), 4: ("bj", "c4")}
    part = {(r.id, r.loc): r._commit for r in keyed.replay_upsert_partitioned(ch).collect()}
    # (3, bj) is wiped by the overwrite of bj; (2, bj) never existed; (1, sh) is deleted.
    assert part == {(2, "sh"): "c1", (3, "gz"): "c2", (4, "bj"): "c4"}
    commits = [r.commit_time for r in keyed.list_commits(ch).orderBy("rank").collect()]
    assert commits == ["c4", "c3", "c2", "c1"]


def test_route_messages(spark):
    from tidemark.sources.files import route_messages

    # Made-up topic messages: JSON, plain text, an unsubscribed topic and a line with no separator.
    lines = spark.createDataFrame(
        [("quote.sh\x01{\"code\":\"600000.SH\"}",), ("quote.sz\x01plain text\x01with separator",),
         ("news\x01{}",), ("no separator",)], "value string")
    routed, rejects = route_messages(lines, ["quote."], {"quote.sh": "sh_sink", "*": "any_sink"})
    got = {r.topic: (r.route, r.payload, None if r.json is None else dict(r.json)) for r in routed.collect()}
    assert got == {
        "quote.sh": ("sh_sink", '{"code":"600000.SH"}', {"code": "600000.SH"}),
        "quote.sz": ("any_sink", "plain text\x01with separator", None),
    }
    assert [r.value for r in rejects.collect()] == ["no separator"]


def test_audit_columns(spark):
    from tidemark.sources.files import with_audit_columns

    df = spark.createDataFrame([("A", float("nan"))], "Code string, Value double")
    out = with_audit_columns(df, ["Code"]).collect()[0]
    assert out.code == "A" and out.value is None and len(out.id) == 20 and out.update_time is not None


def test_upserts_global_and_partitioned(spark):
    cols = "id long, name string, age long, loc string, data_dt string"
    base = spark.createDataFrame([(i, f"n{i}", 20 + i, "sh" if i % 2 else "bj", "2025-01-01") for i in range(1, 11)], cols)
    updates = spark.createDataFrame(
        [(1, "n1", 40, "sh", "2025-01-01"), (2, "n2", 41, "bj", "2025-01-02"), (3, "n3", 42, "gz", "2025-01-02")], cols)
    assert keyed.upsert(base, updates, ["id"]).count() == 10
    part = keyed.upsert_partitioned(base, updates, ["id"], "loc")
    assert part.count() == 11
    assert {r.loc for r in part.where("id = 3").collect()} == {"sh", "gz"}


def test_gain_variants(spark):
    from tidemark.functions.columns import with_change

    df = spark.createDataFrame([(Decimal("19.9999"), Decimal("200.0000"))], "price decimal(18,4), pre_close decimal(18,4)")
    bar = float(with_change(df, "bar").first().gain)
    quote = float(with_change(df, "quote").first().gain)
    assert bar == -0.9 and quote == -90.0001


def test_trailing_ranges_across_leap_days(spark):
    import datetime as dt

    import pandas as pd

    # Made-up daily index history with a row on every calendar day, so the
    # boundary days N years back matter.
    start = dt.date(2019, 1, 1)
    rows = []
    for k in range(2300):
        v = Decimal(1000 + (k * 37) % 101) + Decimal("0.1234567")
        rows.append(("P", int((start + dt.timedelta(days=k)).strftime("%Y%m%d")), v + 1, v - 1, v))
    eod = spark.createDataFrame(rows, "product_code string, trade_day int, high_price decimal(20,7), "
                                      "low_price decimal(20,7), close_price decimal(20,7)")
    query = [r[1] for r in rows[::11]] + [20240229, 20240301, 20250301]
    days = spark.createDataFrame([("P", d, 1) for d in query], "product_code string, trade_day int, valid int")
    got = {r.trade_day: r for r in I.trailing_high_low(days, eod).collect()}
    hist = pd.DataFrame(rows, columns=["p", "d", "h", "l", "c"])
    for d, r in got.items():
        for years in (2, 5):
            lo = int((pd.Timestamp(str(d)) - pd.DateOffset(years=years)).strftime("%Y%m%d"))
            h = hist[(hist.d > lo) & (hist.d < d)]
            assert r[f"high_{years}y"] == (max(h.h.max(), h.c.max()) if len(h) else None)
            assert r[f"low_{years}y"] == (min(h.l.min(), h.c.min()) if len(h) else None)


def test_upsert_table_creates_then_merges(spark):
    import tempfile

    from tidemark.sources.files import upsert_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS upkeep_test LOCATION '{tempfile.mkdtemp(prefix='warehouse-')}'")
    name = "upkeep_test.stock_list"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    assert upsert_table(spark, first, name, ["id"])
    assert not upsert_table(spark, first.limit(0), name, ["id"])
    upsert_table(spark, spark.createDataFrame([("b", 3), ("c", 4)], "id string, v int"), name, ["id"])
    again = spark.createDataFrame([("b", 3), ("c", 4)], "id string, v int")
    upsert_table(spark, again, name, ["id"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_publish_quote_tables_is_idempotent(spark, data_dir):
    import os
    import tempfile

    from tidemark.plans import quotes

    root = os.path.join(data_dir, "sf0.001")
    dest = tempfile.mkdtemp(prefix="quote-tables-")
    quotes.publish_quote_tables(spark, root, dest)
    first = spark.read.parquet(f"{dest}/stock_minute_bars").count()
    quotes.publish_quote_tables(spark, root, dest)
    assert spark.read.parquet(f"{dest}/stock_minute_bars").count() == first == quotes.stock_minute_bars(spark, root).count()
    assert spark.read.parquet(f"{dest}/index_eod").count() == quotes.index_eod(spark, root).count()
