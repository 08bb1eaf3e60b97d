"""Signal and rebalance jobs over daily history, fund holdings and listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators import signals as sig
from tidemark.operators.accounts import account_report, account_values
from tidemark.plans.research import daily_series, macd_daily
from tidemark.session import checkpoint_root, run_folder
from tidemark.sources.tables import read_table

# Research horizon of the rebalance studies and the first day of the MACD screen.
HORIZON_START, HORIZON_END = 20140102, 20250530
MACD_SCREEN_FROM = 20240802


def macd_screen(spark: SparkSession, root: str, from_day: int = MACD_SCREEN_FROM) -> DataFrame:
    return sig.macd_screen(macd_daily(spark, root), from_day)


def limit_up_follow_through(spark: SparkSession, root: str) -> DataFrame:
    daily = read_table(spark, root, "daily_bars", ["stock_code", "trade_dt", "chg_pct", "adjust_type"])
    listings = read_table(spark, root, "listings", ["symbol", "market"])
    return sig.limit_up_follow_through(daily, listings)


def month_end_days(spark: SparkSession, root: str) -> DataFrame:
    return sig.month_end_days(read_table(spark, root, "trade_calendar", ["trade_dt"]))


def _holdings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_holdings", ["fund_code", "end_date", "symbol"])


def holdings_as_of(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    calendar = read_table(spark, root, "trade_calendar", ["trade_dt"])
    return sig.holdings_as_of(_holdings(spark, root), sig.trading_days(calendar, start, end), end)


def listed_holdings(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    listings = read_table(spark, root, "listings", ["ts_code", "list_date", "delist_date"])
    return sig.listed_holdings(holdings_as_of(spark, root, start, end), listings)


def _month_end_candidates(spark: SparkSession, root: str, start: int, end: int) -> DataFrame:
    calendar = read_table(spark, root, "trade_calendar", ["trade_dt"])
    days = sig.month_end_days(calendar).where(F.col("trade_dt").between(start, end)).select("trade_dt")
    listings = read_table(spark, root, "listings", ["ts_code", "list_date", "delist_date"])
    return sig.listed_holdings(sig.holdings_as_of(_holdings(spark, root), days, end), listings)


def macd_cross_signals(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    """Entry and exit targets for listed fund holdings on a MACD signal-line cross."""
    metrics = ind.recursive_metrics(daily_series(spark, root), ["hist_s250", "hist_prev_s250"])
    calendar = read_table(spark, root, "trade_calendar", ["trade_dt"])
    listings = read_table(spark, root, "listings", ["ts_code", "list_date", "delist_date"])
    return sig.macd_cross_signals_from_reports(
        _holdings(spark, root), listings, sig.trading_days(calendar, start, end), metrics, start, end
    )


def rsi_rebalance(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    metrics = ind.recursive_metrics(daily_series(spark, root), ["rsi_rank_s250"])
    return sig.rsi_rebalance(_month_end_candidates(spark, root, start, end), metrics)


def multi_factor_rebalance(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    jvm = ind.cci(ind.moving_average(daily_series(spark, root)))
    metrics = ind.recursive_metrics(
        jvm, ["bar_no", "rsi60_s250", "atr14_s50", "avg_atr_s50"], ["close", "cci14", "ma20"]
    )
    return sig.multi_factor_rebalance(_month_end_candidates(spark, root, start, end), metrics)


def exit_signals(spark: SparkSession, root: str) -> DataFrame:
    jvm = ind.cci(ind.moving_average(daily_series(spark, root)))
    metrics = ind.recursive_metrics(
        jvm,
        ["rsi_rank_s250", "rsi14_s250", "rsi60_s250", "atr14_s20", "mean_atr_s20"],
        ["close", "cci14", "ma20"],
    )
    return sig.exit_signals(metrics)


def _priced_metrics(spark: SparkSession, root: str, metrics: list[str], passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Metrics beside the closes, computed once for both the picks and the exits that need them."""
    checkpoint_root(spark)
    columns = ["stock_code", "trade_dt", "adjust_type", "close", "high", "low", "pre_close"]
    series = read_table(spark, root, "daily_bars", columns).where("adjust_type = 0").drop("adjust_type")
    if passthrough:
        series = ind.cci(ind.moving_average(series))
    return ind.recursive_metrics(series, metrics, ["close", "pre_close", *passthrough]).checkpoint()


def _account(spark: SparkSession, root: str, picks: DataFrame, metrics: DataFrame, sells: Column, start: int, end: int) -> DataFrame:
    days = month_end_days(spark, root).where(F.col("trade_dt").between(start, end))
    return account_values(picks, metrics.select("stock_code", "trade_dt", "close", "pre_close", sells.alias("sells")), days, end)


def fund_backtest(spark: SparkSession, root: str, start: int = HORIZON_START, end: int = HORIZON_END) -> DataFrame:
    """Value of each fund's account that buys the month-end RSI picks and sells on a high RSI percentile."""
    metrics = _priced_metrics(spark, root, ["rsi_rank_s250"])
    picks = sig.rsi_rebalance(_month_end_candidates(spark, root, start, end), metrics)
    return _account(spark, root, picks, metrics, sig.exit_flags()["rank_exit"], start, end)


def strategy_report(
    spark: SparkSession, root: str, history: str | None = None, start: int = HORIZON_START, end: int = HORIZON_END
) -> DataFrame:
    """Compare accounts of the RSI and the multi-factor picks; their values per rebalance day go to the new folder ``history``."""
    metrics = _priced_metrics(
        spark, root,
        ["bar_no", "rsi_rank_s250", "rsi60_s250", "atr14_s50", "avg_atr_s50", "atr14_s20", "mean_atr_s20"], ("cci14", "ma20"),
    )
    candidates, flags = _month_end_candidates(spark, root, start, end), sig.exit_flags()
    factor_exit = F.coalesce(flags["stop"], F.lit(False)) | F.coalesce(flags["take_profit"], F.lit(False))
    accounts = {
        "rsi": _account(spark, root, sig.rsi_rebalance(candidates, metrics), metrics, flags["rank_exit"], start, end),
        "factor": _account(spark, root, sig.multi_factor_rebalance(candidates, metrics), metrics, factor_exit, start, end),
    }
    history = history or run_folder(spark, "accounts")
    both = [account.withColumn("strategy", F.lit(name)) for name, account in accounts.items()]
    both[0].unionByName(both[1]).write.partitionBy("strategy").parquet(history)
    return account_report(spark.read.parquet(history))


# Reference SQL (DuckDB); the tests compare the jobs above with these statements.

MONTH_END_DAYS_SQL = """
SELECT CAST(trade_dt // 100 AS INTEGER) AS month, max(trade_dt) AS trade_dt FROM trade_calendar GROUP BY 1
"""

LIMIT_UP_FOLLOW_THROUGH_SQL = """
WITH rows AS (
  SELECT stock_code, trade_dt, chg_pct FROM daily_bars
  WHERE adjust_type = 0 AND chg_pct < 11
    AND stock_code IN (SELECT symbol FROM listings WHERE market = '主板')
), lagged AS (
  SELECT *, lag(chg_pct, 1) OVER w AS lag1, lag(chg_pct, 2) OVER w AS lag2 FROM rows
  WINDOW w AS (PARTITION BY stock_code ORDER BY trade_dt)
)
SELECT count(*) FILTER (WHERE lag1 BETWEEN 9.9 AND 10.5 AND lag2 <= 9.5) AS setups,
       count(*) FILTER (WHERE lag1 BETWEEN 9.9 AND 10.5 AND lag2 <= 9.5 AND chg_pct >= 1) AS follow_through
FROM lagged
"""

HOLDINGS_AS_OF_SQL = """
WITH days AS (SELECT DISTINCT trade_dt FROM trade_calendar WHERE trade_dt BETWEEN 20140102 AND 20250530),
reports AS (SELECT DISTINCT fund_code, CAST(end_date AS INTEGER) AS end_date, symbol FROM fund_holdings),
picked AS (
  SELECT f.fund_code, d.trade_dt, (SELECT max(r.end_date) FROM reports r WHERE r.fund_code = f.fund_code AND r.end_date <= d.trade_dt) AS end_date
  FROM (SELECT DISTINCT fund_code FROM reports) f, days d
)
SELECT p.fund_code, p.trade_dt, p.end_date, r.symbol
FROM picked p JOIN reports r ON r.fund_code = p.fund_code AND r.end_date = p.end_date
"""

LISTED_HOLDINGS_SQL = HOLDINGS_AS_OF_SQL.replace(
    "SELECT p.fund_code, p.trade_dt, p.end_date, r.symbol\nFROM picked p JOIN reports r ON r.fund_code = p.fund_code AND r.end_date = p.end_date",
    """SELECT p.fund_code, p.trade_dt, p.end_date, r.symbol
FROM picked p JOIN reports r ON r.fund_code = p.fund_code AND r.end_date = p.end_date
WHERE EXISTS (
  SELECT 1 FROM listings l
  WHERE l.ts_code = r.symbol
    AND CAST(strftime(try_strptime(l.list_date, '%Y%m%d'), '%Y%m%d') AS INTEGER) <= p.trade_dt
    AND (l.delist_date IS NULL OR try_strptime(l.delist_date, '%Y%m%d') IS NULL
         OR p.trade_dt < CAST(strftime(try_strptime(l.delist_date, '%Y%m%d'), '%Y%m%d') AS INTEGER)))""",
)
