"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session minutes (HHmm) in which ticks are kept: the opening call at 09:25,
# the morning 09:30-11:29, the afternoon 13:00-14:57 and the close at 15:00.
OPENING_CALL_MINUTE = 925
MORNING_SESSION = (930, 1129)
AFTERNOON_SESSION = (1300, 1457)
CLOSING_MINUTE = 1500

# Exchange-local offset of Shanghai and Shenzhen time.
EXCHANGE_OFFSET = "+08:00"

_TEN_THOUSANDTH = Decimal("0.0001")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so thresholds never see NaN (NaN > x is true in Spark)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_integer_text(c: Column) -> Column:
    """True when the text is a base-10 integer: optional minus sign and digits only."""
    return c.rlike(r"^-?[0-9]+\z")


def scale_price(raw: Column) -> Column:
    """Raw integer price (yuan x 10,000) to a decimal(18,4) price, exact at 4 places."""
    return (raw.try_cast("decimal(22,0)") * F.lit(_TEN_THOUSANDTH)).try_cast("decimal(18,4)")


def minute_of(realtime: Column | str) -> Column:
    """``HHmmssSSS`` as an int to the minute ``HHmm``."""
    c = F.col(realtime) if isinstance(realtime, str) else realtime
    return F.floor(c / 100000).cast("int")


def millis_of_day(realtime: Column | str) -> Column:
    """``HHmmssSSS`` to milliseconds since midnight."""
    c = F.col(realtime) if isinstance(realtime, str) else realtime
    hh = F.floor(c / 10000000)
    mm = F.floor(c / 100000) % 100
    ss = F.floor(c / 1000) % 100
    ms = c % 1000
    return ((hh * 3600 + mm * 60 + ss) * 1000 + ms).cast("long")


SESSION_MINUTES = tuple(
    [OPENING_CALL_MINUTE]
    + list(range(MORNING_SESSION[0], MORNING_SESSION[1] + 1))
    + list(range(AFTERNOON_SESSION[0], AFTERNOON_SESSION[1] + 1))
    + [CLOSING_MINUTE]
)


def in_session(minute: Column | str) -> Column:
    """Minute lies in the opening call, a continuous session or the close (bounds inclusive).

    A set lookup evaluates the minute once, which matters when it is derived
    from a raw line inside a pushed-down filter.
    """
    m = F.col(minute) if isinstance(minute, str) else minute
    return m.isin(list(SESSION_MINUTES))


def event_time(day: Column | str, realtime: Column | str, offset: str = EXCHANGE_OFFSET) -> Column:
    """Instant of a tick: ``yyyyMMdd`` day plus ``HHmmssSSS`` time, read in the exchange zone.

    The time is added to midnight, so a second of 60 or more runs into the next
    minute; only a day that does not exist gives NULL.
    """
    d = F.col(day) if isinstance(day, str) else day
    midnight = F.try_make_timestamp(
        F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), (d % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit(offset),
    )
    return F.timestamp_millis(F.unix_millis(midnight) + millis_of_day(realtime).cast("long"))


def day_date(day_int: Column | str) -> Column:
    """``yyyyMMdd`` int to a date (NULL when it is not a valid day)."""
    c = F.col(day_int) if isinstance(day_int, str) else day_int
    return F.to_date(F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")))


def text_day_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL when missing or not a valid day."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd"))))


def day_int(date: Column | str) -> Column:
    """Date to a ``yyyyMMdd`` int."""
    c = F.col(date) if isinstance(date, str) else date
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def shift_years(day: Column | str, years: int) -> Column:
    """``yyyyMMdd`` int moved by whole calendar years (Feb 29 becomes Feb 28)."""
    return day_int(F.add_months(day_date(day), 12 * years))


def month_span(start_day: Column | str, end_day: Column | str) -> Column:
    """Inclusive number of months between two ``yyyyMMdd`` days; the day of month is ignored."""
    a = F.col(start_day) if isinstance(start_day, str) else start_day
    b = F.col(end_day) if isinstance(end_day, str) else end_day
    ya, ma = F.floor(a / 10000), F.floor(a / 100) % 100
    yb, mb = F.floor(b / 10000), F.floor(b / 100) % 100
    return (12 * (yb - ya) + (mb - ma) + 1).cast("int")


def suffix_code(code: Column | str) -> Column:
    """Vendor code ``sh600519`` to ``600519.SH``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.substring(c, -6, 6), F.lit("."), F.upper(F.substring(c, 1, 2)))


# Exchange suffixes and the market identifier codes they stand for.
EXCHANGE_MIC = {"SH": "XSHG", "SZ": "XSHE"}


def exchange_code(code: Column | str) -> Column:
    """``600519.SH`` to ``600519.XSHG`` and ``000001.SZ`` to ``000001.XSHE``."""
    c = F.col(code) if isinstance(code, str) else code
    out = c
    for suffix, mic in EXCHANGE_MIC.items():
        out = F.regexp_replace(out, rf"\.{suffix}$", f".{mic}")
    return out


def stock_symbol(code: Column | str) -> Column:
    """First six characters of a tick code (``600000.SH`` to ``600000``)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 1, 6)


def visit_time(text: Column | str, offset: str = EXCHANGE_OFFSET) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` to an instant, reading it in the exchange zone."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp(F.concat(c, F.lit(offset)), "yyyy-MM-dd HH:mm:ssXXX")


# Store-key kinds: 901 for a stock quote, 902 for an index quote.
STOCK_KIND, INDEX_KIND = "901", "902"


def store_key(kind: str = STOCK_KIND) -> Column:
    """Hash key of the latest-quote store: '69' + kind + characters 9-24 of md5('')."""
    return F.concat(F.lit("69" + kind), F.substring(F.md5(F.lit("")), 9, 16))


_ARRIVAL_STEP = Decimal(10**20)


def arrival_key(realtime: Column | str = "realtime", seq: Column | str = "seq") -> Column:
    """One decimal(38,0) that orders ticks by (realtime, seq).

    Any long seq spans less than 10^20, so ``realtime x 10^20 + seq`` keeps the
    pair order exactly. A single fixed-width key lets ``max_by`` run in a hash
    aggregate instead of sorting the ticks.
    """
    r = F.col(realtime) if isinstance(realtime, str) else realtime
    q = F.col(seq) if isinstance(seq, str) else seq
    return (r.cast("decimal(38,0)") * F.lit(_ARRIVAL_STEP) + q.cast("decimal(38,0)")).cast("decimal(38,0)")


def bar_gain(price: Column, pre_close: Column) -> Column:
    """Stock bar gain: round(price / pre_close, 6) - 1, NULL when pre_close is 0."""
    ratio = F.try_divide(price, F.when(pre_close != 0, pre_close))
    return (F.round(ratio, 6) - F.lit(1)).cast("decimal(18,6)")


def index_gain(price: Column, pre_close: Column) -> Column:
    """Index gain: round(price / pre_close, 4) - 1, NULL when pre_close is 0 or NULL."""
    ratio = F.try_divide(price, F.when(pre_close != 0, pre_close))
    return (F.round(ratio, 4) - F.lit(1)).cast("decimal(18,4)")


def quote_gain(price: Column, pre_close: Column) -> Column:
    """Latest-quote gain in percent: round((price - pre_close) / pre_close, 6) x 100; 0 when pre_close is 0."""
    return F.when(pre_close == 0, F.lit(0)).otherwise(F.round(F.try_divide(price - pre_close, pre_close), 6) * F.lit(100))


def snapshot_change(price: Column, pre_close: Column) -> Column:
    """Snapshot change as a fraction, (price - pre_close) / pre_close; NULL when pre_close is 0."""
    return F.try_divide(price - pre_close, F.when(pre_close != 0, pre_close))


def board_gain(price: Column, pre_close: Column) -> Column:
    """Board-scan change in percent as a double; NULL when pre_close is 0."""
    return snapshot_change(price.cast("double"), pre_close.cast("double")) * 100


GAIN_VARIANTS = {"bar": bar_gain, "index": index_gain, "quote": quote_gain, "snapshot": snapshot_change, "board": board_gain}


def with_change(df, variant: str = "bar", price: str = "price", pre_close: str = "pre_close"):
    """Adds ``change = price - pre_close`` and ``gain`` by one of the gain formulas.

    The formulas are not interchangeable: they round at different points.
    """
    p, c = F.col(price), F.col(pre_close)
    return df.withColumn("change", p - c).withColumn("gain", GAIN_VARIANTS[variant](p, c))


def stable_id(*cols: Column | str) -> Column:
    """A row id that depends only on the business key: 20 hex characters of SHA-256."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 20)
