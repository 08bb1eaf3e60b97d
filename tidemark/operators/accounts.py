"""Value of fund accounts that follow month-end picks, and how such accounts compare.

An account puts its whole value into its picks by weight on each rebalance day
and holds each until an exit flag or the next rebalance day. What a stock earns
in a period is the same for every fund, so it is worked out once per stock and
period; accounts then only multiply the gains of their periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import day_date, day_int, stock_symbol

START_VALUE = 200_000.0


def period_growth(bars: DataFrame, days: DataFrame) -> DataFrame:
    """What each stock bought on a rebalance day is worth at the next one, per unit, and whether it was sold before it.

    ``bars`` has close, pre_close and ``sells``, the exit flag, per stock and
    day. A stock grows by close / pre_close on every bar after the purchase, up
    to and including the first one that sells it. A bar without a previous
    close changes nothing, and a NULL flag doesn't sell. ``days`` is bounded by
    the calendar, and so is the broadcast list of the days in each period.
    """
    periods = days.select(F.col("trade_dt").alias("bought"), F.lead("trade_dt").over(Window.orderBy("trade_dt")).alias("until"))
    held_days = periods.where("until IS NOT NULL").select(
        "bought", "until", F.explode(F.sequence(F.date_add(day_date("bought"), 1), day_date("until"))).alias("_d")
    ).select("bought", "until", day_int("_d").alias("trade_dt"))
    sells = F.coalesce("sells", F.lit(False))
    earlier = Window.partitionBy("stock_code", "bought").orderBy("trade_dt").rowsBetween(Window.unboundedPreceding, -1)
    held = bars.join(F.broadcast(held_days), "trade_dt").withColumn("_sold", F.max(sells).over(earlier))
    close, before = F.col("close").cast("double"), F.col("pre_close").cast("double")
    return held.where(~F.coalesce("_sold", F.lit(False))).groupBy("stock_code", "bought").agg(
        F.product(F.when(before != 0, close / before).otherwise(1.0)).alias("growth"),
        F.bool_or(sells & (F.col("trade_dt") < F.col("until"))).alias("early"),
    )


def account_values(picks: DataFrame, bars: DataFrame, days: DataFrame, end: int) -> DataFrame:
    """Each fund's account on every rebalance day from its first one with picks, up to ``end``.

    ``picks`` has fund_code, trade_dt, symbol and weight; ``days`` has each
    ``month`` and its rebalance day. ``value`` is what the account is worth
    before it buys, ``picks`` what it buys that day, and ``sold_early`` how many
    picks of the period just over were sold before that day.
    """
    growth = period_growth(bars, days).withColumnRenamed("bought", "trade_dt")
    bought = (
        picks.withColumn("stock_code", stock_symbol("symbol")).join(growth, ["stock_code", "trade_dt"], "left")
        .groupBy("fund_code", "trade_dt").agg(
            F.count(F.lit(1)).alias("_picks"),
            F.sum(F.col("weight") * (F.coalesce("growth", F.lit(1.0)) - 1)).alias("_gain"),
            F.count_if("early").alias("_early"),
        )
    )
    first = bought.groupBy("fund_code").agg(day_date(F.min("trade_dt")).alias("_first"))
    months = F.explode(F.sequence(F.trunc("_first", "month"), day_date(F.lit(end)), F.expr("interval 1 month")))
    rows = (
        first.select("fund_code", months.alias("_m")).select("fund_code", (F.year("_m") * 100 + F.month("_m")).alias("month"))
        .join(F.broadcast(days), "month").join(bought, ["fund_code", "trade_dt"], "left")
    )
    order = Window.partitionBy("fund_code").orderBy("trade_dt")
    so_far = F.product(1 + F.coalesce("_gain", F.lit(0.0))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "fund_code", "trade_dt",
        (START_VALUE * F.coalesce(so_far, F.lit(1.0))).alias("value"),
        F.coalesce("_picks", F.lit(0)).cast("long").alias("picks"),
        F.coalesce(F.lag("_early").over(order), F.lit(0)).cast("long").alias("sold_early"),
    )


def account_report(history: DataFrame) -> DataFrame:
    """One row per fund and strategy: return, volatility, worst loss and winning periods of its account.

    A period that starts without any value returns 0; volatility is NULL with
    fewer than two periods.
    """
    order = Window.partitionBy("fund_code", "strategy").orderBy("trade_dt")
    before, peak = F.lag("value").over(order), F.max("value").over(order)
    periods = history.withColumns({
        "_return": F.when(before == 0, 0.0).otherwise(F.col("value") / before - 1), "_fall": (peak - F.col("value")) / peak,
    })
    end_value = F.max_by("value", "trade_dt")
    return periods.groupBy("fund_code", "strategy").agg(
        F.min("trade_dt").alias("start_dt"), F.max("trade_dt").alias("end_dt"), F.count("_return").alias("periods"),
        end_value.alias("end_value"), (end_value / START_VALUE - 1).alias("total_return"),
        F.stddev_samp("_return").alias("volatility"), F.max("_fall").alias("max_drawdown"),
        F.count_if(F.round("_return", 6) > 0).alias("winning"), F.sum("sold_early").alias("sold_early"),
    )
