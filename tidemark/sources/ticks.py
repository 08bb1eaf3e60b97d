"""Raw tick lines to typed ticks.

A tick line is one ``\\x01``-separated quote message. Fields, zero-based:
3 realtime (HHmmssSSS), 4 code, 7 day, 8 state, 9 pre_close, 10 open,
11 high, 12 low, 13 price, 19 volume, 20 amount. Prices are yuan x 10,000.
Volume and amount are cumulative for the day; open, high and low are
day-to-date. Parsing is a fixed projection of built-in expressions, so it
runs the same in batch and in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import in_session, is_integer_text, minute_of, scale_price

FIELD_SEP = "\x01"
MIN_FIELDS = 21

# Zero-based positions of the fields a tick uses.
F_REALTIME, F_CODE, F_DAY, F_STATE = 3, 4, 7, 8
F_PRE_CLOSE, F_OPEN, F_HIGH, F_LOW, F_PRICE = 9, 10, 11, 12, 13
F_VOLUME, F_AMOUNT = 19, 20
F_UPPER_LIMIT, F_LOWER_LIMIT = 16, 17

# Fields that must be base-10 integers for a line to parse.
INTEGER_FIELDS = (F_REALTIME, F_DAY, F_STATE, F_PRE_CLOSE, F_OPEN, F_HIGH, F_LOW, F_PRICE, F_VOLUME, F_AMOUNT)

TICK_COLUMNS = (
    "seq", "stock_code", "trade_day", "realtime", "state",
    "pre_close", "open", "high", "low", "price", "volume", "amount",
)


def head_fields(value: Column) -> Column:
    """The line cut after its 21st field, without decoding the rest.

    Fields past 20 are never used, and some feeds carry trailing fields
    thousands of characters long; ``substring_index`` works on the raw bytes.
    """
    return F.substring_index(value, FIELD_SEP, MIN_FIELDS)


def split_fields(value: Column) -> Column:
    """The first 21 fields of the line as an array (fewer when the line is short)."""
    return F.split(head_fields(value), FIELD_SEP, -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _reject_reason(fields: Column) -> Column:
    """NULL for a parsable line, else why it was rejected."""
    reason = F.when(F.size(fields) < MIN_FIELDS, F.lit("too_few_fields"))
    for i in INTEGER_FIELDS:
        reason = reason.when(~F.coalesce(is_integer_text(_field(fields, i)), F.lit(False)), F.lit(f"field_{i}_not_integer"))
    return reason


def well_formed_pattern() -> str:
    """One anchored regular expression accepting exactly the parsable lines.

    Applied to ``head_fields`` of the line: exactly 21 fields, and the
    integer fields are base-10 integers. One left-to-right match decides, so
    the line is not split just to be validated.
    """
    integer, anything = "-?[0-9]+", f"[^{FIELD_SEP}]*"
    fields = [integer if i in INTEGER_FIELDS else anything for i in range(MIN_FIELDS)]
    return "^" + FIELD_SEP.join(fields) + "\\z"


def _typed_fields(value: Column) -> list[Column]:
    fields = split_fields(value)
    return [
        _field(fields, F_CODE).alias("stock_code"),
        _field(fields, F_DAY).try_cast("int").alias("trade_day"),
        _field(fields, F_REALTIME).try_cast("int").alias("realtime"),
        _field(fields, F_STATE).try_cast("int").alias("state"),
        scale_price(_field(fields, F_PRE_CLOSE)).alias("pre_close"),
        scale_price(_field(fields, F_OPEN)).alias("open"),
        scale_price(_field(fields, F_HIGH)).alias("high"),
        scale_price(_field(fields, F_LOW)).alias("low"),
        scale_price(_field(fields, F_PRICE)).alias("price"),
        _field(fields, F_VOLUME).try_cast("long").alias("volume"),
        _field(fields, F_AMOUNT).try_cast("long").alias("amount"),
    ]


def parse_tick_lines(lines: DataFrame, value_col: str = "value", seq_col: str = "seq") -> DataFrame:
    """Every line with its parsed fields and a ``reject_reason`` (NULL when the line parses).

    Meant for quarantine reporting; ``ingest_ticks`` is the fast path.
    """
    fields = split_fields(F.col(value_col))
    return lines.select(
        F.col(seq_col).alias("seq"),
        F.col(value_col).alias("value"),
        _reject_reason(fields).alias("reject_reason"),
        *_typed_fields(F.col(value_col)),
    )


def ingest_ticks(lines: DataFrame, value_col: str = "value", seq_col: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (parsed ticks, rejects with seq, line and reason).

    Validity is one anchored regular expression; only valid lines are split,
    once, into typed columns. No filter on state, price or session is
    applied here; see ``valid_ticks``.
    """
    ok = F.coalesce(head_fields(F.col(value_col)).rlike(well_formed_pattern()), F.lit(False))
    ticks = lines.where(ok).select(F.col(seq_col).alias("seq"), *_typed_fields(F.col(value_col)))
    bad = lines.where(~ok)
    rejects = bad.select(
        F.col(seq_col).alias("seq"),
        F.col(value_col).alias("value"),
        F.coalesce(_reject_reason(split_fields(F.col(value_col))), F.lit("malformed")).alias("reject_reason"),
    )
    return ticks.select(*TICK_COLUMNS), rejects


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a normal state, a non-zero price and a minute inside the trading session."""
    return ticks.where(
        (F.col("state") > 0) & (F.col("price") != 0) & in_session(minute_of("realtime"))
    )


# Field patterns that make a parsed tick valid: a positive state that fits an
# int, a non-zero price that fits decimal(18,4) after scaling, and a realtime
# whose minute (all but its last five digits) lies in 925, 930-1129,
# 1300-1457 or 1500.
_POSITIVE_STATE = (
    "0*([1-9][0-9]{0,8}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}|2147[0-3][0-9]{5}"
    "|21474[0-7][0-9]{4}|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-7])"
)
_NONZERO_PRICE = "-?0*[1-9][0-9]{0,17}"
_SESSION_REALTIME = "0*(925|9[3-9][0-9]|10[0-9][0-9]|11[0-2][0-9]|1[34][0-4][0-9]|13[5-9][0-9]|145[0-7]|1500)[0-9]{5}"


def valid_line_pattern() -> str:
    """One anchored pattern accepting exactly the lines that parse into valid in-session ticks."""
    integer, anything = "-?[0-9]+", f"[^{FIELD_SEP}]*"
    special = {F_STATE: _POSITIVE_STATE, F_PRICE: _NONZERO_PRICE, F_REALTIME: _SESSION_REALTIME}
    fields = [
        special.get(i, integer if i in INTEGER_FIELDS else anything) for i in range(MIN_FIELDS)
    ]
    return "^" + FIELD_SEP.join(fields) + "\\z"


def clean_ticks(
    lines: DataFrame, value_col: str = "value", seq_col: str = "seq", limits: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Parsed, valid, in-session ticks; one row per kept feed row (repeats stay separate).

    Validity is decided on the line by one pattern before anything is
    parsed, so each kept line is split and typed exactly once. The result
    equals ``valid_ticks`` over ``ingest_ticks``. With ``limits`` the day's
    upper_limit and lower_limit come along, NULL where the field is no integer.
    Columns of the feed named in ``carry`` stay beside the tick's.
    """
    keep = F.coalesce(head_fields(F.col(value_col)).rlike(valid_line_pattern()), F.lit(False))
    fields, extra = split_fields(F.col(value_col)), []
    if limits:
        for name, at in (("upper_limit", F_UPPER_LIMIT), ("lower_limit", F_LOWER_LIMIT)):
            extra.append(scale_price(F.when(is_integer_text(_field(fields, at)), _field(fields, at))).alias(name))
    ticks = lines.where(keep).select(F.col(seq_col).alias("seq"), *_typed_fields(F.col(value_col)), *extra, *carry)
    return ticks.select(*TICK_COLUMNS, *(["upper_limit", "lower_limit"] if limits else []), *carry)
