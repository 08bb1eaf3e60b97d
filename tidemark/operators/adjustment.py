"""Prices adjusted for dividends and splits, so that these do not look like price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ("open", "close", "high", "low", "pre_close")


def adjusted_prices(daily: DataFrame) -> DataFrame:
    """Forward- (1) and backward-adjusted (2) prices of each stock from its unadjusted rows.

    A day's step is its previous close over the stored close of the row before,
    1 where either is 0. Forward adjustment multiplies by all later steps, so
    the last row keeps its prices; backward adjustment divides by all steps so
    far, so the first row does.
    """
    stock = Window.partitionBy("stock_code")
    before = F.lag("close").over(stock.orderBy("trade_dt"))
    step = F.when((F.col("pre_close") != 0) & (before != 0), F.col("pre_close").cast("double") / before.cast("double"))
    rows = daily.where("adjust_type = 0").withColumn("step", F.coalesce(step, F.lit(1.0)))
    so_far = stock.orderBy("trade_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = stock.orderBy(F.desc("trade_dt")).rowsBetween(Window.unboundedPreceding, -1)
    factors = rows.withColumn("backward", 1 / F.product("step").over(so_far)).withColumn(
        "forward", F.coalesce(F.product("step").over(later), F.lit(1.0))
    )
    both = F.explode(F.array(
        F.struct(F.lit(1).alias("adjust_type"), F.col("forward").alias("factor")),
        F.struct(F.lit(2).alias("adjust_type"), F.col("backward").alias("factor")),
    ))
    return factors.select("stock_code", "trade_dt", *PRICES, both.alias("by")).select(
        "stock_code", "trade_dt", "by.*", *[(F.col(p).cast("double") * F.col("by.factor")).alias(p) for p in PRICES]
    )
