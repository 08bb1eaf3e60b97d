"""Share-weighted indices from stock bars.

An index level at a minute is ``sum(member price x adj_share) / divisor``,
where a member's price is carried forward from its last bar of the day, or
its previous close before its first bar. Instead of building the full
(product x member x minute) grid, every stock bar is turned into a *change*
of its carried price (exact in decimals); members join those changes, the
changes are summed per (product, day, minute) and a running sum per
(product, day) adds them to the opening value. The intermediate is
therefore one row per member bar, and each window holds at most one day of
minutes for one product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import day_date, index_gain, shift_years, stock_symbol


def index_constituents(products: DataFrame, members: DataFrame) -> DataFrame:
    """Valid products of each day with that day's members; a product without members is kept."""
    valid = products.where(F.col("valid") == 1).select(
        "trade_day", "product_code", "product_name", "divisor", "close_price"
    )
    mem = members.select("trade_day", "product_code", "stock_code", "adj_share")
    return valid.join(mem, ["trade_day", "product_code"], "left").select(
        "trade_day", "product_code", "product_name", "divisor", "close_price", "stock_code", "adj_share"
    )


def previous_close(stock_days: DataFrame, daily: DataFrame) -> DataFrame:
    """Strict backward as-of: close of each stock's newest stored daily row before the day.

    ``stock_days`` has (stock_code, trade_day) in tick-code form; ``daily`` has
    (stock_code, trade_dt, close) with six-digit codes. Both sides are stacked
    and one window per symbol carries the last stored (day, close) forward, so
    the work is linear in the history. A query row sorts before a stored row of
    the same day, which keeps the lookup strict. A NULL close is returned as
    is; older rows are not consulted.
    """
    q = stock_days.select(
        stock_symbol("stock_code").alias("_sym"),
        F.col("trade_day").alias("_day"),
        F.lit(0).alias("_kind"),
        "stock_code",
        F.lit(None).cast("struct<trade_dt:int,close:decimal(10,2)>").alias("_bar"),
    )
    b = daily.select(
        F.col("stock_code").alias("_sym"),
        F.col("trade_dt").alias("_day"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("stock_code"),
        F.struct(F.col("trade_dt"), F.col("close").cast("decimal(10,2)").alias("close")).alias("_bar"),
    )
    w = (
        Window.partitionBy("_sym")
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = q.unionByName(b).withColumn("_prev", F.last("_bar", ignorenulls=True).over(w))
    return stacked.where(F.col("_kind") == 0).select(
        "stock_code",
        F.col("_day").alias("trade_day"),
        F.col("_prev.trade_dt").alias("prev_trade_dt"),
        F.col("_prev.close").alias("prev_close"),
    )


def _state(price, pre_close):
    """Breadth state of a carried price: 1 rising, -1 falling, 0 flat, NULL not counted."""
    return F.when(pre_close.isNull() | price.isNull() | (price == 0), F.lit(None)).otherwise(
        F.signum(price - pre_close).cast("int")
    )


def _flag(state, value):
    return F.when(state == value, 1).otherwise(0)


def _member_changes(bars: DataFrame, prev_close: DataFrame) -> DataFrame:
    """Per stock bar: change of the carried price, of the day total amount and of the breadth state."""
    w = Window.partitionBy("stock_code", "trade_day").orderBy("trade_time")
    b = bars.select("stock_code", "trade_day", "trade_time", "price", "amount", "total_amount").join(
        prev_close.select("stock_code", "trade_day", "prev_close"), ["stock_code", "trade_day"], "inner"
    )
    pc = F.col("prev_close")
    before = F.coalesce(F.lag("price").over(w), pc)
    opening = F.coalesce(pc.cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    now_state = _state(F.col("price"), pc)
    prev_state = _state(before, pc)
    return b.select(
        "stock_code",
        "trade_day",
        "trade_time",
        (F.col("price") - F.coalesce(F.lag("price").over(w), opening)).alias("d_price"),
        F.col("amount").alias("bar_amount"),
        (F.col("total_amount") - F.coalesce(F.lag("total_amount").over(w), F.lit(0))).alias("d_total"),
        (_flag(now_state, 1) - _flag(prev_state, 1)).alias("d_rising"),
        (_flag(now_state, -1) - _flag(prev_state, -1)).alias("d_falling"),
        (_flag(now_state, 0) - _flag(prev_state, 0)).alias("d_flat"),
    )


def index_minute_frame(
    bars: DataFrame, products: DataFrame, members: DataFrame, daily: DataFrame
) -> DataFrame:
    """Index level, turnover and breadth per valid product and minute of the day's bar grid.

    Columns: product_code, product_name, trade_day, trade_time, price,
    pre_close, change, gain, amount, total_amount, member_bars, rising,
    falling, flat. ``member_bars`` counts members with a bar in that minute.
    """
    prods = products.where(F.col("valid") == 1).select(
        "trade_day", "product_code", "product_name", "divisor", "close_price"
    )
    mem = members.select("trade_day", "product_code", "stock_code", "adj_share").join(
        prods.select("trade_day", "product_code"), ["trade_day", "product_code"], "left_semi"
    )
    member_days = mem.select("stock_code", "trade_day").distinct()
    pcs = previous_close(member_days, daily)

    mem_pc = mem.join(pcs, ["stock_code", "trade_day"], "left")
    opening = mem_pc.groupBy("trade_day", "product_code").agg(
        F.sum(F.col("adj_share") * F.coalesce(F.col("prev_close"), F.lit(0))).alias("base_value"),
        F.sum(F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0), 1).otherwise(0)).alias("base_flat"),
    )

    changes = _member_changes(bars, pcs)
    per_minute = (
        mem.join(changes, ["stock_code", "trade_day"], "inner")
        .groupBy("product_code", "trade_day", "trade_time")
        .agg(
            F.sum(F.col("adj_share") * F.col("d_price")).alias("d_value"),
            F.sum("bar_amount").alias("amount"),
            F.sum("d_total").alias("d_total"),
            F.sum("d_rising").alias("d_rising"),
            F.sum("d_falling").alias("d_falling"),
            F.sum("d_flat").alias("d_flat"),
            F.count(F.lit(1)).alias("member_bars"),
        )
    )

    # One row per day and minute with any bar: at most ~240 per day, so broadcast.
    minutes = bars.select("trade_day", "trade_time").distinct()
    grid = prods.join(F.broadcast(minutes), "trade_day", "inner")
    grid = grid.join(per_minute, ["product_code", "trade_day", "trade_time"], "left").join(
        opening, ["trade_day", "product_code"], "left"
    )

    w = (
        Window.partitionBy("product_code", "trade_day")
        .orderBy("trade_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(w)

    # level = round(value / divisor, 10) x 1000, rounded half up once, exactly:
    # with N and D the values scaled to integers, level x 10^7 is
    # (2 N 10^10 + D) div 2D in integral decimal arithmetic.
    # Both terms are cast to a common decimal first: adding a (31,2) to a
    # (38,4) would otherwise overflow the precision and drop a decimal place.
    value = F.coalesce(F.col("base_value"), F.lit(0)).cast("decimal(30,4)") + running("d_value").cast("decimal(30,4)")
    grid = grid.withColumn("_n", (value * F.lit(10000)).cast("decimal(38,0)")).withColumn(
        "_d", (F.col("divisor") * F.lit(10000)).cast("decimal(38,0)")
    )
    scaled = F.expr("(_n * 20000000000 + _d) div (2 * _d)")
    level = F.when(F.col("_d") != 0, scaled.cast("decimal(20,0)") * F.lit(Decimal("0.0000001"))).cast("decimal(20,7)")
    out = grid.select(
        "product_code",
        "product_name",
        "trade_day",
        "trade_time",
        level.alias("price"),
        F.col("close_price").alias("pre_close"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("long").alias("amount"),
        running("d_total").cast("long").alias("total_amount"),
        F.coalesce(F.col("member_bars"), F.lit(0)).cast("long").alias("member_bars"),
        running("d_rising").cast("long").alias("rising"),
        running("d_falling").cast("long").alias("falling"),
        (F.coalesce(F.col("base_flat"), F.lit(0)) + running("d_flat")).cast("long").alias("flat"),
    )
    return out.select(
        "product_code",
        "product_name",
        "trade_day",
        "trade_time",
        "price",
        "pre_close",
        (F.col("price") - F.col("pre_close")).cast("decimal(20,7)").alias("change"),
        index_gain(F.col("price"), F.col("pre_close")).alias("gain"),
        "amount",
        "total_amount",
        "member_bars",
        "rising",
        "falling",
        "flat",
    )


INDEX_MINUTE_COLUMNS = (
    "product_code", "product_name", "trade_day", "trade_time",
    "price", "pre_close", "change", "gain", "amount", "total_amount",
)


def index_minute(frame: DataFrame) -> DataFrame:
    """The published columns of the index minute table."""
    return frame.select(*INDEX_MINUTE_COLUMNS)


def index_breadth(frame: DataFrame) -> DataFrame:
    """Rising, falling and flat members per product and minute."""
    return frame.select("product_code", "trade_day", "trade_time", "rising", "falling", "flat")


def index_eod(frame: DataFrame) -> DataFrame:
    """Open, high, low, close and amount per product and day.

    Open, high and low use minutes where a member traded and the level is
    positive; close and amount come from the day's last minute. Missing
    values and a zero close fall back to the previous close of the index.
    """
    eligible = (F.col("member_bars") > 0) & (F.col("price") > 0)
    agg = frame.groupBy("product_code", "product_name", "trade_day").agg(
        F.min_by(F.when(eligible, F.col("price")), F.when(eligible, F.col("trade_time"))).alias("open_raw"),
        F.max(F.when(eligible, F.col("price"))).alias("high_raw"),
        F.min(F.when(eligible, F.col("price"))).alias("low_raw"),
        F.max_by("price", "trade_time").alias("close_raw"),
        F.max_by("total_amount", "trade_time").alias("amount"),
        F.first("pre_close").alias("pre_close"),
    )
    pc = F.col("pre_close")
    return agg.select(
        "product_code",
        "product_name",
        "trade_day",
        F.coalesce("open_raw", pc).cast("decimal(20,7)").alias("open_price"),
        F.coalesce("high_raw", pc).cast("decimal(20,7)").alias("high_price"),
        F.coalesce("low_raw", pc).cast("decimal(20,7)").alias("low_price"),
        F.coalesce(F.when(F.col("close_raw") != 0, F.col("close_raw")), pc).cast("decimal(20,7)").alias("close_price"),
        pc.cast("decimal(20,7)").alias("pre_close_price"),
        F.lit(1).cast("decimal(20,7)").alias("adj_factor"),
        F.col("amount").cast("long").alias("amount"),
    )


def index_realtime(index_minutes: DataFrame) -> DataFrame:
    """Newest level of each product: the row with the greatest (day, minute)."""
    last = F.max_by(F.struct("trade_day", "trade_time", "price", "gain"), F.struct("trade_day", "trade_time"))
    return index_minutes.groupBy("product_code").agg(last.alias("r")).select(
        "product_code", "r.trade_day", "r.trade_time", "r.price", "r.gain"
    )


# Fewest calendar days N years can span (no leap day crossed).
_MIN_SPAN = {2: 730, 5: 1826}


def trailing_high_low(products: DataFrame, eod: DataFrame) -> DataFrame:
    """Two- and five-year high and low of each valid product before each day.

    History rows lie strictly after the day shifted back N calendar years and
    strictly before the day. N years span 730 or 731 days (1826 or 1827 for
    five), so a fixed range frame of the shortest span covers all but at most
    one day; a second frame of exactly that day adds it when the span is the
    longer one. One window pass over one product's EOD history, bounded by
    the calendar; values stay decimal.
    """
    epoch = F.lit("1970-01-01").cast("date")
    hist = eod.select(
        "product_code",
        F.lit(None).cast("int").alias("trade_day"),
        F.datediff(day_date("trade_day"), epoch).alias("_n"),
        F.greatest("high_price", "close_price").alias("_hi"),
        F.least("low_price", "close_price").alias("_lo"),
    )
    days = products.where(F.col("valid") == 1).select("product_code", "trade_day").distinct().select(
        "product_code",
        "trade_day",
        F.datediff(day_date("trade_day"), epoch).alias("_n"),
        F.lit(None).cast(hist.schema["_hi"].dataType).alias("_hi"),
        F.lit(None).cast(hist.schema["_lo"].dataType).alias("_lo"),
    )
    ordered = Window.partitionBy("product_code").orderBy("_n")
    ranges = []
    out = days.unionByName(hist)
    for years, span in _MIN_SPAN.items():
        inside = ordered.rangeBetween(-(span - 1), -1)
        boundary = ordered.rangeBetween(-span, -span)
        # The boundary day belongs to the range only when N years back is further than the shortest span.
        longer = F.datediff(day_date(shift_years("trade_day", -years)), epoch) < F.col("_n") - span
        hi = F.greatest(F.max("_hi").over(inside), F.when(longer, F.max("_hi").over(boundary)))
        lo = F.least(F.min("_lo").over(inside), F.when(longer, F.min("_lo").over(boundary)))
        ranges += [hi.cast("decimal(20,7)").alias(f"high_{years}y"), lo.cast("decimal(20,7)").alias(f"low_{years}y")]
    return out.select("product_code", "trade_day", *ranges).where(F.col("trade_day").isNotNull())


def index_new_high_low(index_minutes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flags minutes whose level is strictly outside the trailing two- or five-year range."""
    j = index_minutes.select("product_code", "trade_day", "trade_time", "price").join(
        ranges, ["product_code", "trade_day"], "left"
    )
    p = F.col("price")
    return j.select(
        "product_code",
        "trade_day",
        "trade_time",
        "price",
        (p > F.col("high_2y")).alias("new_high_2y"),
        (p < F.col("low_2y")).alias("new_low_2y"),
        (p > F.col("high_5y")).alias("new_high_5y"),
        (p < F.col("low_5y")).alias("new_low_5y"),
    )
