"""Daily research jobs: indicators over each stock's stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import adjustment
from tidemark.operators import indicators as ind
from tidemark.sources.tables import read_table

_DAILY_COLUMNS = ["stock_code", "trade_dt", "close", "high", "low", "adjust_type"]


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.daily_series(read_table(spark, root, "daily_bars", _DAILY_COLUMNS))


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Forward- and backward-adjusted daily prices of every stock."""
    columns = ["stock_code", "trade_dt", "adjust_type", *adjustment.PRICES]
    return adjustment.adjusted_prices(read_table(spark, root, "daily_bars", columns))


def ema_close(spark: SparkSession, root: str) -> DataFrame:
    m = ind.recursive_metrics(daily_series(spark, root), ["ema12"])
    return m.select("stock_code", "trade_dt", F.col("ema12").alias("ema"))


def macd_daily(spark: SparkSession, root: str) -> DataFrame:
    return ind.recursive_metrics(daily_series(spark, root), ["dif", "dem", "macd"], ["close"])


def macd_mean_seeded(spark: SparkSession, root: str) -> DataFrame:
    m = ind.recursive_metrics(daily_series(spark, root), ["ms_macd", "ms_signal", "ms_hist"])
    return m.select(
        "stock_code", "trade_dt",
        F.col("ms_macd").alias("macd"), F.col("ms_signal").alias("signal"), F.col("ms_hist").alias("hist"),
    )


def rsi_daily(spark: SparkSession, root: str) -> DataFrame:
    return ind.recursive_metrics(daily_series(spark, root), ["rsi14", "rsi60"])


def atr_daily(spark: SparkSession, root: str) -> DataFrame:
    return ind.recursive_metrics(daily_series(spark, root), ["atr14"])


def cci_daily(spark: SparkSession, root: str) -> DataFrame:
    return ind.cci(daily_series(spark, root)).select("stock_code", "trade_dt", "cci14")


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    return ind.moving_average(daily_series(spark, root)).select("stock_code", "trade_dt", "ma20")


def pct_rank_cross_section(spark: SparkSession, root: str) -> DataFrame:
    daily = read_table(spark, root, "daily_bars", ["stock_code", "trade_dt", "chg_pct", "adjust_type"])
    daily = daily.where(F.col("adjust_type") == 0).drop("adjust_type")
    return ind.pct_rank(daily, "chg_pct", "trade_dt").select("stock_code", "trade_dt", "chg_pct", "pct_rank")


def rsi_percentile(spark: SparkSession, root: str) -> DataFrame:
    m = ind.recursive_metrics(daily_series(spark, root), ["rsi60_s250", "rsi_rank_s250"])
    return m.select(
        "stock_code", "trade_dt", F.col("rsi60_s250").alias("rsi60"), F.col("rsi_rank_s250").alias("rsi_rank")
    )


def daily_indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per stock-day with the full-history indicators the screens use."""
    jvm = ind.cci(ind.moving_average(daily_series(spark, root)))
    rec = ind.recursive_metrics(jvm, ["dif", "dem", "macd", "rsi14", "rsi60", "atr14"], ["close", "cci14", "ma20"])
    return rec.select(
        "stock_code", "trade_dt", "close", "dif", "dem", "macd", "rsi14", "rsi60", "cci14", "atr14", "ma20"
    )


# Reference SQL (DuckDB); the tests compare the jobs above with these statements.

MOVING_AVERAGE_CLOSE_SQL = """
SELECT stock_code, trade_dt,
       CASE WHEN count(close) OVER w >= 20 THEN CAST(avg(close) OVER w AS DOUBLE) END AS ma20
FROM daily_bars WHERE adjust_type = 0
WINDOW w AS (PARTITION BY stock_code ORDER BY trade_dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

PCT_RANK_CROSS_SECTION_SQL = """
SELECT stock_code, trade_dt, chg_pct,
       CASE WHEN chg_pct IS NOT NULL THEN
         (rank() OVER (PARTITION BY trade_dt ORDER BY chg_pct NULLS LAST)
          + (count(*) OVER (PARTITION BY trade_dt, chg_pct) - 1) / 2.0)
         / count(chg_pct) OVER (PARTITION BY trade_dt) END AS pct_rank
FROM daily_bars WHERE adjust_type = 0
"""

EMA_CLOSE_SQL = """
WITH s AS (
  SELECT stock_code, list(CAST(close AS DOUBLE) ORDER BY trade_dt) AS closes, list(trade_dt ORDER BY trade_dt) AS days
  FROM daily_bars WHERE adjust_type = 0 GROUP BY stock_code
), e AS (
  SELECT stock_code, days,
         list_reduce(list_transform(closes, lambda x: [x]),
                     lambda acc, x: list_append(acc, (2.0 / 13) * x[1] + (1 - 2.0 / 13) * acc[-1])) AS emas
  FROM s
)
SELECT stock_code, unnest(days) AS trade_dt, unnest(emas) AS ema FROM e
"""
