"""Jobs without reference SQL, checked against brute-force versions, exact round trips or error bounds."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.plans import batch, feeds, quotes, research, strategies


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _null_smallest(v):
    missing = v is None or (isinstance(v, float) and np.isnan(v))
    return (0, 0) if missing else (1, v)


def _precombined(rows: pd.DataFrame, keys) -> pd.DataFrame:
    """Newest row per key: greatest data_dt, age, name, loc, with NULL smallest."""
    order = ["data_dt", "age", "name", "loc"]
    ranked = rows.assign(_k=[tuple(_null_smallest(v) for v in r) for r in rows[order].to_numpy(dtype=object)])
    ranked = ranked.sort_values("_k", kind="stable")
    return ranked.groupby(list(keys), dropna=False).tail(1).drop(columns="_k")


def test_index_realtime_and_cross_section(spark, data_dir):
    root = _root(data_dir)
    minutes = quotes.index_minute(spark, root).toPandas()
    last = minutes.sort_values(["trade_day", "trade_time"]).groupby("product_code").tail(1)
    got = {r.product_code: (r.trade_day, r.trade_time, r.price) for r in quotes.index_realtime(spark, root).collect()}
    assert got == {r.product_code: (r.trade_day, r.trade_time, r.price) for r in last.itertuples()}

    bars = quotes.stock_minute_bars(spark, root)
    exploded = quotes.minute_cross_section(spark, root).select(
        "trade_day", "trade_time", F.explode("quotes").alias("stock_code", "q")
    ).select("stock_code", "trade_day", "trade_time", "q.price", "q.gain", "q.volume", "q.amount")
    flat = bars.select("stock_code", "trade_day", "trade_time", "price", "gain", "volume", "amount")
    assert exploded.exceptAll(flat).count() == 0 and flat.exceptAll(exploded).count() == 0


def test_trailing_high_low_brute_force(spark, data_dir):
    root = _root(data_dir)
    eod = quotes.index_eod(spark, root).toPandas()
    products = spark.read.parquet(f"{root}/index_products.parquet").where("valid = 1").toPandas()
    got = {(r.product_code, r.trade_day): r for r in quotes.trailing_high_low(spark, root).collect()}
    for p in products.itertuples():
        day = pd.Timestamp(str(p.trade_day))
        for years in (2, 5):
            lo = int((day - pd.DateOffset(years=years)).strftime("%Y%m%d"))
            h = eod[(eod.product_code == p.product_code) & (eod.trade_day > lo) & (eod.trade_day < p.trade_day)]
            row = got[(p.product_code, p.trade_day)]
            if h.empty:
                assert row[f"high_{years}y"] is None and row[f"low_{years}y"] is None
            else:
                assert row[f"high_{years}y"] == max(h.high_price.max(), h.close_price.max())
                assert row[f"low_{years}y"] == min(h.low_price.min(), h.close_price.min())


def test_distinct_stocks_approx_within_bound(spark, data_dir):
    root = _root(data_dir)
    exact = quotes.clean_ticks(spark, root).select("stock_code").distinct().count()
    approx = quotes.distinct_stocks_approx(spark, root).first().approx_stocks
    assert abs(approx - exact) <= 0.05 * exact


def test_macd_screen_brute_force(spark, data_dir):
    root = _root(data_dir)
    daily = spark.read.parquet(f"{root}/daily_bars.parquet").where("adjust_type = 0").toPandas()
    expected = set()
    for code, g in daily.sort_values("trade_dt").groupby("stock_code"):
        dif, _, mac = ind.macd(g.close.astype(float).to_numpy())
        days = g.trade_dt.to_numpy()
        idx = np.nonzero(days >= strategies.MACD_SCREEN_FROM)[0]
        if not len(idx):
            continue
        i = idx[0]
        lag1 = mac[i - 1] if i >= 1 else np.nan
        lag2 = mac[i - 2] if i >= 2 else np.nan
        if mac[i] >= 0 and (lag1 < 0 or lag2 < 0) and dif[i] > 0:
            expected |= {(code, int(d)) for d in days[idx]}
    got = {(r.stock_code, r.trade_dt) for r in strategies.macd_screen(spark, root).collect()}
    assert got == expected


def test_exit_and_rebalance_shapes(spark, data_dir):
    root = _root(data_dir)
    exits = strategies.exit_signals(spark, root)
    assert exits.count() == spark.read.parquet(f"{root}/daily_bars.parquet").where("adjust_type = 0").count()
    picks = strategies.rsi_rebalance(spark, root).toPandas()
    assert (picks.groupby(["fund_code", "trade_dt"]).size() <= 10).all()
    assert (picks.rsi_rank <= 0.1).all()
    sums = picks.groupby(["fund_code", "trade_dt"]).weight.sum()
    assert np.allclose(sums, 1.0)
    mf = strategies.multi_factor_rebalance(spark, root).toPandas()
    assert (mf.groupby(["fund_code", "trade_dt"]).size() <= 15).all()
    assert mf.score.between(0, 3).all()


def test_indicator_panel_matches_single_queries(spark, data_dir):
    root = _root(data_dir)
    panel = research.daily_indicator_panel(spark, root)
    rsi = research.rsi_daily(spark, root)
    mismatched = panel.alias("p").join(rsi.alias("r"), ["stock_code", "trade_dt"]).where(
        ~F.col("p.rsi14").eqNullSafe(F.col("r.rsi14")) | ~F.col("p.rsi60").eqNullSafe(F.col("r.rsi60"))
    )
    assert mismatched.count() == 0
    assert batch.sorted_closes(spark, root).count() == panel.select("stock_code").distinct().count()
    assert feeds.board_scan(spark, root).count() > 0


def test_cross_first_signals_equal_candidate_path(spark, data_dir):
    from tidemark.operators import signals as sig
    from tidemark.plans.research import daily_series

    root = _root(data_dir)
    metrics = ind.recursive_metrics(daily_series(spark, root), ["hist_s250", "hist_prev_s250"])
    by_candidates = sig.macd_cross_signals(strategies.listed_holdings(spark, root), metrics)
    by_crosses = strategies.macd_cross_signals(spark, root)
    assert by_crosses.exceptAll(by_candidates).count() == 0
    assert by_candidates.exceptAll(by_crosses).count() == 0
