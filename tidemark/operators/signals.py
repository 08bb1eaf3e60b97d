"""Screens, fund holdings as of a day, and rebalance signals.

Each screen is a signal table over every symbol and day rather than a loop
over symbols: indicators come from ``indicators`` per stock, holdings are
expanded to the days they are known on, and picks are ranked per (fund, day)
with ``row_number``, a bounded per-group top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import day_date, day_int, stock_symbol, text_day_date
from tidemark.operators.joins import asof_latest

MAIN_BOARD = "主板"


def _false_if_null(c):
    return F.coalesce(c, F.lit(False))


def macd_screen(macd_rows: DataFrame, from_day: int) -> DataFrame:
    """Stocks whose first row on or after ``from_day`` has just turned MACD non-negative.

    The row must have macd >= 0, a negative macd one or two rows earlier, and
    dif > 0 (comparisons with NULL are false). Returns every row of passing
    stocks from ``from_day`` on.
    """
    w = Window.partitionBy("stock_code").orderBy("trade_dt")
    lagged = macd_rows.withColumn("lag1", F.lag("macd", 1).over(w)).withColumn("lag2", F.lag("macd", 2).over(w))
    since = lagged.where(F.col("trade_dt") >= from_day)
    first = since.groupBy("stock_code").agg(
        F.min_by(F.struct("macd", "lag1", "lag2", "dif"), F.col("trade_dt")).alias("f")
    )
    passing = first.where(
        _false_if_null(F.col("f.macd") >= 0)
        & (_false_if_null(F.col("f.lag1") < 0) | _false_if_null(F.col("f.lag2") < 0))
        & _false_if_null(F.col("f.dif") > 0)
    ).select("stock_code")
    return since.join(passing, "stock_code", "left_semi").select(
        "stock_code", "trade_dt", "close", "dif", "dem", "macd"
    )


def main_board_symbols(listings: DataFrame) -> DataFrame:
    """Distinct six-digit symbols listed on the main board."""
    return listings.where(F.col("market") == MAIN_BOARD).select(F.col("symbol").alias("stock_code")).distinct()


def limit_up_follow_through(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Main-board limit-up setups and how many were followed by a gain of at least 1 %.

    Rows with chg_pct >= 11 (or NULL) are dropped before lagging, so a
    setup looks at the previous two remaining rows.
    """
    rows = (
        daily.where((F.col("adjust_type") == 0) & (F.col("chg_pct") < 11))
        .select("stock_code", "trade_dt", "chg_pct")
        .join(main_board_symbols(listings), "stock_code", "left_semi")
    )
    w = Window.partitionBy("stock_code").orderBy("trade_dt")
    lagged = rows.withColumn("lag1", F.lag("chg_pct", 1).over(w)).withColumn("lag2", F.lag("chg_pct", 2).over(w))
    setup = F.col("lag1").between(9.9, 10.5) & (F.col("lag2") <= 9.5)
    return lagged.agg(
        F.count_if(_false_if_null(setup)).cast("long").alias("setups"),
        F.count_if(_false_if_null(setup & (F.col("chg_pct") >= 1))).cast("long").alias("follow_through"),
    )


def month_end_days(calendar: DataFrame) -> DataFrame:
    """Last trading day of each month (a day listed twice counts once)."""
    return calendar.groupBy(F.floor(F.col("trade_dt") / 100).cast("int").alias("month")).agg(
        F.max("trade_dt").alias("trade_dt")
    )


def trading_days(calendar: DataFrame, start: int, end: int) -> DataFrame:
    """Distinct trading days in [start, end]."""
    return calendar.where(F.col("trade_dt").between(start, end)).select("trade_dt").distinct()


def report_spans(holdings: DataFrame, end: int) -> tuple[DataFrame, DataFrame]:
    """(reports, spans): distinct holding rows, and each fund report's validity [end_date, next end_date).

    The last report of a fund stays valid up to ``end``. Both are small:
    one row per holding line and one per (fund, report).
    """
    reports = holdings.select(
        "fund_code", F.col("end_date").try_cast("int").alias("end_date"), "symbol"
    ).where(F.col("end_date").isNotNull()).distinct()
    periods = reports.select("fund_code", "end_date").distinct()
    w = Window.partitionBy("fund_code").orderBy("end_date")
    nxt = F.lead("end_date").over(w)
    last_day = F.when(nxt.isNull(), F.lit(end)).otherwise(day_int(F.date_sub(day_date(nxt), 1)))
    spans = periods.select("fund_code", "end_date", day_date("end_date").alias("_from"), day_date(last_day).alias("_to"))
    return reports, spans.where(F.col("_from") <= F.col("_to"))


def holdings_as_of(holdings: DataFrame, days: DataFrame, end: int) -> DataFrame:
    """Each fund's holdings as known on each day, from its newest report ending on or before it.

    Report periods of a fund become validity intervals [end_date, next
    end_date); each interval is expanded to its calendar days with
    ``sequence`` and kept where ``days`` (a bounded calendar, broadcast) has
    a trading day. Repeated holding rows collapse.
    """
    reports, spans = report_spans(holdings, end)
    expanded = spans.select(
        "fund_code", "end_date", F.explode(F.sequence("_from", "_to")).alias("_d")
    ).select("fund_code", "end_date", day_int("_d").alias("trade_dt")).join(F.broadcast(days.select("trade_dt").distinct()), "trade_dt", "inner")
    return expanded.join(reports, ["fund_code", "end_date"], "inner").select(
        "fund_code", "trade_dt", "end_date", "symbol"
    )


def listed_holdings(held: DataFrame, listings: DataFrame) -> DataFrame:
    """Holdings restricted to instruments listed on the day: list_date <= day < delist_date."""
    lst = listings.select(
        F.col("ts_code"),
        day_int(text_day_date("list_date")).alias("_list"),
        day_int(text_day_date("delist_date")).alias("_delist"),
    ).where(F.col("_list").isNotNull()).distinct()
    cond = (
        (held["symbol"] == lst["ts_code"])
        & (lst["_list"] <= held["trade_dt"])
        & (lst["_delist"].isNull() | (held["trade_dt"] < lst["_delist"]))
    )
    return held.join(lst, cond, "left_semi")


def candidate_metrics(candidates: DataFrame, metrics: DataFrame, values: list[str]) -> DataFrame:
    """Attach to each (fund, day, symbol) the metrics of the symbol's newest bar on or before the day."""
    keys = candidates.select(stock_symbol("symbol").alias("stock_code"), "trade_dt")
    found = asof_latest(keys, metrics, "stock_code", "trade_dt", values)
    return candidates.withColumn("stock_code", stock_symbol("symbol")).join(
        found, ["stock_code", "trade_dt"], "left"
    )


def _cross(h1, h2):
    return F.when((h1 > 0) & (h2 < 0), F.lit("up")).when((h1 < 0) & (h2 > 0), F.lit("down"))


def _targets(direction):
    return F.when(direction == "up", F.lit(20000)).when(direction == "down", F.lit(0)).cast("long")


def macd_cross_signals(candidates: DataFrame, metrics: DataFrame) -> DataFrame:
    """Entry (target 20,000) on an upward and exit (target 0) on a downward MACD signal-line cross.

    ``metrics`` carries hist_s250 and hist_prev_s250 per stock and bar day.
    A cross needs strict sign change: touching zero is no cross. This form
    takes ready candidate rows; ``macd_cross_signals_from_reports`` avoids
    expanding every holding to every day.
    """
    j = candidate_metrics(candidates, metrics, ["hist_s250", "hist_prev_s250"])
    direction = _cross(F.col("hist_s250"), F.col("hist_prev_s250"))
    return j.select(
        "fund_code", "trade_dt", "symbol", direction.alias("direction"), _targets(direction).alias("target_value")
    ).where(F.col("direction").isNotNull())


def macd_cross_signals_from_reports(
    holdings: DataFrame, listings: DataFrame, days: DataFrame, metrics: DataFrame, start: int, end: int
) -> DataFrame:
    """The same signals, starting from the crosses, which are rare, instead of from every holding-day.

    A bar that crosses decides the signal for every trading day from its own
    day until the stock's next bar. Those (stock, day) pairs are joined to
    report validity intervals through the month they fall in: each interval
    is split into its months (a quarter report spans about three), so the
    join key is (stock, month) and only then the day range is checked. The
    listing filter applies last, to crossing rows only.
    """
    bars = metrics.where(F.col("trade_dt") <= end).select(
        "stock_code", "trade_dt", F.lead("trade_dt").over(Window.partitionBy("stock_code").orderBy("trade_dt")).alias("_next"),
        _cross(F.col("hist_s250"), F.col("hist_prev_s250")).alias("direction"),
    ).where(F.col("direction").isNotNull())
    last = F.when(F.col("_next").isNull(), day_date(F.lit(end))).otherwise(F.date_sub(day_date("_next"), 1))
    cross_days = (
        bars.select("stock_code", "direction", F.explode(F.sequence(day_date("trade_dt"), last)).alias("_d"))
        .select("stock_code", "direction", day_int("_d").alias("trade_dt"))
        .where(F.col("trade_dt").between(start, end))
        .join(F.broadcast(days.select("trade_dt").distinct()), "trade_dt", "inner")
        .withColumn("_month", F.floor(F.col("trade_dt") / 100))
    )
    reports, spans = report_spans(holdings, end)
    months = spans.select(
        "fund_code", "end_date", day_int("_to").alias("_to_day"),
        F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month"))).alias("_m"),
    ).select("fund_code", "end_date", "_to_day", (F.year("_m") * 100 + F.month("_m")).alias("_month"))
    held = reports.withColumn("stock_code", stock_symbol("symbol")).join(months, ["fund_code", "end_date"], "inner")
    hits = held.join(cross_days, ["stock_code", "_month"], "inner").where(
        F.col("trade_dt").between(F.col("end_date"), F.col("_to_day"))
    )
    signals = hits.select(
        "fund_code", "trade_dt", "symbol", "end_date", "direction", _targets(F.col("direction")).alias("target_value")
    )
    return listed_holdings(signals, listings).select("fund_code", "trade_dt", "symbol", "direction", "target_value")


def equal_weights(picks: DataFrame, by=("fund_code", "trade_dt")) -> DataFrame:
    """Weight 1/n for each of the n picks of a rebalance group."""
    return picks.withColumn(
        "weight", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy(*by))
    )


def rsi_rebalance(candidates: DataFrame, metrics: DataFrame, max_rank: float = 0.1, top: int = 10) -> DataFrame:
    """Up to ``top`` holdings per fund and day with the lowest RSI percentile (<= max_rank), equal weights."""
    j = candidate_metrics(candidates, metrics, ["rsi_rank_s250"]).where(F.col("rsi_rank_s250") <= max_rank)
    w = Window.partitionBy("fund_code", "trade_dt").orderBy("rsi_rank_s250", "symbol")
    picks = j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
    return equal_weights(picks).select(
        "fund_code", "trade_dt", "symbol", F.col("rsi_rank_s250").alias("rsi_rank"), "weight"
    )


def multi_factor_rebalance(candidates: DataFrame, metrics: DataFrame, top: int = 15, min_bars: int = 50) -> DataFrame:
    """Top holdings per fund and day by a three-point oversold score, equal weights.

    One point each for (RSI60 < 30 and CCI14 < -100), ATR14 below its 20-bar
    mean, and close below MA20; a NULL test scores 0. Candidates with fewer
    than ``min_bars`` bars up to the day are skipped.
    """
    values = ["bar_no", "close", "rsi60_s250", "cci14", "atr14_s50", "avg_atr_s50", "ma20"]
    j = candidate_metrics(candidates, metrics, values).where(F.col("bar_no") >= min_bars - 1)

    def point(cond):
        return F.when(_false_if_null(cond), 1).otherwise(0)

    score = (
        point((F.col("rsi60_s250") < 30) & (F.col("cci14") < -100))
        + point(F.col("atr14_s50") < F.col("avg_atr_s50"))
        + point(F.col("close") < F.col("ma20"))
    ).cast("int")
    scored = j.withColumn("score", score)
    w = Window.partitionBy("fund_code", "trade_dt").orderBy(F.col("score").desc(), F.col("symbol"))
    picks = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
    return equal_weights(picks).select("fund_code", "trade_dt", "symbol", "score", "weight")


def exit_flags() -> dict[str, Column]:
    """The exit flags of a stock-day from its metrics; a flag is NULL when a value it needs is NULL."""
    close = F.col("close").cast("double")
    take = (F.col("rsi60_s250") > 70) & ((close - F.col("ma20")) > F.lit(0.05) * close)
    return {
        "rank_exit": F.col("rsi_rank_s250") >= 0.95,
        "rsi_exit": F.col("rsi14_s250") > 70,
        "stop": (F.col("cci14") < -200) | (F.col("atr14_s20") > F.lit(2) * F.col("mean_atr_s20")),
        "take_profit": F.when(F.col("rsi60_s250").isNotNull() & F.col("ma20").isNotNull(), take),
    }


def exit_signals(metrics: DataFrame) -> DataFrame:
    """Four exit flags per stock-day."""
    return metrics.select("stock_code", "trade_dt", *[flag.alias(name) for name, flag in exit_flags().items()])
