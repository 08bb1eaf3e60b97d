"""Batch jobs over a data folder: ticks, bars, end-of-day rows and indices.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
market tables as Parquet, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.operators import feeds
from tidemark.operators import indices as I
from tidemark.operators.quote_store import SCHEMAS, QuoteStore, in_time
from tidemark.session import run_folder
from tidemark.sources import ticks as S
from tidemark.sources.files import upsert_by_day
from tidemark.sources.tables import read_table
from tidemark.sources.topic import FileTopic


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed lines (seq, value)."""
    return read_table(spark, root, "tick_feed", ["seq", "value"])


def clean_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed, valid, in-session ticks of the feed."""
    return S.clean_ticks(feed_lines(spark, root)).select(*S.TICK_COLUMNS)


def tick_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that do not parse, with seq and reason (the quarantine)."""
    return S.ingest_ticks(feed_lines(spark, root))[1]


def parsed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every parsable feed line as a typed tick, with no validity filter."""
    return S.ingest_ticks(feed_lines(spark, root))[0]


def minute_last(spark: SparkSession, root: str) -> DataFrame:
    return B.minute_last(clean_ticks(spark, root))


def stock_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.stock_minute_bars(minute_last(spark, root))


def minute_cross_section(spark: SparkSession, root: str) -> DataFrame:
    return B.minute_cross_section(stock_minute_bars(spark, root))


def stock_eod(spark: SparkSession, root: str) -> DataFrame:
    return B.stock_eod(clean_ticks(spark, root))


def minute_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price of every stock minute bar."""
    return B.minute_vwap(stock_minute_bars(spark, root))


def limit_touches(spark: SparkSession, root: str) -> DataFrame:
    """Which stocks traded at their daily price limits each day, and when they first did."""
    return B.limit_touches(S.clean_ticks(feed_lines(spark, root), limits=True))


def running_high_low(spark: SparkSession, root: str) -> DataFrame:
    return B.running_high_low(minute_last(spark, root))


def ticks_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return B.ticks_per_minute(parsed_ticks(spark, root))


def event_time_advance(spark: SparkSession, root: str) -> DataFrame:
    return B.event_time_advance(parsed_ticks(spark, root))


def distinct_stocks_approx(spark: SparkSession, root: str) -> DataFrame:
    return B.distinct_stocks_approx(clean_ticks(spark, root))


def extract_watch_list(spark: SparkSession, root: str) -> DataFrame:
    codes = read_table(spark, root, "index_members", ["stock_code"])
    return feeds.extract_symbols(feed_lines(spark, root), codes)


def write_watch_list(spark: SparkSession, root: str, dest: str) -> None:
    """The watch-list lines as text files at ``dest``, replacing earlier output."""
    extract_watch_list(spark, root).select("value").write.mode("overwrite").text(dest)


def replay_tick_dump(spark: SparkSession, root: str) -> DataFrame:
    return feeds.replay_messages(feed_lines(spark, root))


def tick_topic_replay(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Publish the replay of the tick dump to the topic at ``topic``, going on after a stop, and read the topic back."""
    log = FileTopic(spark, topic or run_folder(spark, "tick_topic"))
    log.publish(replay_tick_dump(spark, root))
    return log.read()


def trading_day_ticks(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "index_products", ["trade_day", "valid"])
    return feeds.trading_day_ticks(clean_ticks(spark, root), products).select(*S.TICK_COLUMNS)


def publish_quote_tables(spark: SparkSession, root: str, dest: str) -> None:
    """Upsert bars, stock EOD, index minutes and index EOD under ``dest``, each partitioned by day.

    Bars and EOD rows are keyed by stock, index rows by product; a feed that
    holds only some stocks of a day leaves the rows of the others in place.
    """
    last = B.minute_last(clean_ticks(spark, root))
    bars = B.stock_minute_bars(last)
    products, members, daily = _reference(spark, root)
    frame = I.index_minute_frame(bars, products, members, daily)
    upsert_by_day(bars, f"{dest}/stock_minute_bars", ["stock_code", "trade_day", "trade_time"])
    upsert_by_day(B.stock_eod(last), f"{dest}/stock_eod", ["stock_code", "trade_day"])
    upsert_by_day(I.index_minute(frame), f"{dest}/index_minute", ["product_code", "trade_day", "trade_time"])
    upsert_by_day(I.index_eod(frame), f"{dest}/index_eod", ["product_code", "trade_day"])


def _reference(spark: SparkSession, root: str):
    products = read_table(spark, root, "index_products")
    members = read_table(spark, root, "index_members")
    daily = read_table(spark, root, "daily_bars", ["stock_code", "trade_dt", "close", "adjust_type"]).where(
        F.col("adjust_type") == 0
    )
    return products, members, daily


def index_constituents(spark: SparkSession, root: str) -> DataFrame:
    products, members, _ = _reference(spark, root)
    return I.index_constituents(products, members)


def index_frame(spark: SparkSession, root: str) -> DataFrame:
    """Index levels, turnover and breadth per product and minute (all derived columns)."""
    products, members, daily = _reference(spark, root)
    return I.index_minute_frame(stock_minute_bars(spark, root), products, members, daily)


def index_minute(spark: SparkSession, root: str) -> DataFrame:
    return I.index_minute(index_frame(spark, root))


def index_eod(spark: SparkSession, root: str) -> DataFrame:
    return I.index_eod(index_frame(spark, root))


def index_realtime(spark: SparkSession, root: str) -> DataFrame:
    return I.index_realtime(index_minute(spark, root))


def index_breadth(spark: SparkSession, root: str) -> DataFrame:
    return I.index_breadth(index_frame(spark, root))


def late_tick_corrections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored bars that late ticks change, beside what they were when their minute closed.

    The tables at ``store`` first take the ticks that came in time, then the
    late ones, and end up as if all had come in time.
    """
    lines = read_table(spark, root, "tick_feed", ["seq", "value", "received_at"])
    ticks = S.clean_ticks(lines, carry=["received_at"]).withColumn("late", ~in_time())
    # Parsed once; a row per stock minute, and one more where ticks came late.
    path = run_folder(spark, "minutes")
    B.minute_last(ticks, ["late"]).write.partitionBy("late").parquet(path)
    minutes = spark.read.schema(f"{SCHEMAS['minute_last']}, late boolean").parquet(path)
    tables = QuoteStore(spark, store or run_folder(spark, "quote_tables"), *_reference(spark, root))
    tables.add("in time", minutes.where("NOT late"))
    return tables.corrected_bars(tables.add("late", minutes.where("late")))


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    _, _, daily = _reference(spark, root)
    eod = stock_eod(spark, root).select("stock_code", "trade_day")
    return I.previous_close(eod, daily)


def trailing_high_low(spark: SparkSession, root: str) -> DataFrame:
    products, _, _ = _reference(spark, root)
    return I.trailing_high_low(products, index_eod(spark, root))


def index_new_high_low(spark: SparkSession, root: str) -> DataFrame:
    products, members, daily = _reference(spark, root)
    frame = I.index_minute_frame(stock_minute_bars(spark, root), products, members, daily)
    ranges = I.trailing_high_low(products, I.index_eod(frame))
    return I.index_new_high_low(I.index_minute(frame), ranges)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names); the
# tests compare the jobs above with these statements.
# ---------------------------------------------------------------------------

_PARSED_TICKS_CTE = """
WITH split_lines AS (
  SELECT seq, string_split(value, chr(1)) AS f FROM tick_feed
), parsed AS (
  SELECT seq,
         f[5] AS stock_code,
         TRY_CAST(f[8] AS INTEGER) AS trade_day,
         TRY_CAST(f[4] AS INTEGER) AS realtime,
         TRY_CAST(f[9] AS INTEGER) AS state,
         CAST(TRY_CAST(f[10] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) AS pre_close,
         CAST(TRY_CAST(f[11] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) AS open,
         CAST(TRY_CAST(f[12] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) AS high,
         CAST(TRY_CAST(f[13] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) AS low,
         CAST(TRY_CAST(f[14] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) AS price,
         TRY_CAST(f[20] AS BIGINT) AS volume,
         TRY_CAST(f[21] AS BIGINT) AS amount
  FROM split_lines
  WHERE len(f) >= 21
    AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[8], '-?[0-9]+')
    AND regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+')
    AND regexp_full_match(f[11], '-?[0-9]+') AND regexp_full_match(f[12], '-?[0-9]+')
    AND regexp_full_match(f[13], '-?[0-9]+') AND regexp_full_match(f[14], '-?[0-9]+')
    AND regexp_full_match(f[20], '-?[0-9]+') AND regexp_full_match(f[21], '-?[0-9]+')
), clean AS (
  SELECT * FROM parsed
  WHERE state > 0 AND price <> 0
    AND (realtime // 100000 = 925 OR realtime // 100000 BETWEEN 930 AND 1129
         OR realtime // 100000 BETWEEN 1300 AND 1457 OR realtime // 100000 = 1500)
), last_ticks AS (
  SELECT stock_code, trade_day, realtime // 100000 AS trade_time,
         arg_max(seq, (realtime, seq)) AS seq,
         arg_max(realtime, (realtime, seq)) AS realtime,
         arg_max(pre_close, (realtime, seq)) AS pre_close,
         arg_max(open, (realtime, seq)) AS open,
         arg_max(high, (realtime, seq)) AS high,
         arg_max(low, (realtime, seq)) AS low,
         arg_max(price, (realtime, seq)) AS price,
         arg_max(volume, (realtime, seq)) AS volume,
         arg_max(amount, (realtime, seq)) AS amount
  FROM clean GROUP BY ALL
)
"""

CLEAN_TICKS_SQL = _PARSED_TICKS_CTE + """
SELECT seq, stock_code, trade_day, realtime, state, pre_close, open, high, low, price, volume, amount FROM clean
"""

MINUTE_LAST_SQL = _PARSED_TICKS_CTE + """
SELECT stock_code, trade_day, CAST(trade_time AS INTEGER) AS trade_time, seq, realtime,
       pre_close, open, high, low, price, volume, amount
FROM last_ticks
"""

STOCK_MINUTE_BARS_SQL = _PARSED_TICKS_CTE + """
SELECT stock_code, trade_day, CAST(trade_time AS INTEGER) AS trade_time, realtime AS real_time, price, pre_close,
       CAST(price - pre_close AS DECIMAL(18,4)) AS change,
       CAST(CASE WHEN pre_close <> 0 THEN
         CAST((CAST(price * 10000 AS HUGEINT) * 2000000 + CAST(pre_close * 10000 AS HUGEINT))
              // (2 * CAST(pre_close * 10000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) - 1
       END AS DECIMAL(18,6)) AS gain,
       volume - coalesce(lag(volume) OVER w, 0) AS volume,
       volume AS total_volume,
       amount - coalesce(lag(amount) OVER w, 0) AS amount,
       amount AS total_amount
FROM last_ticks
WINDOW w AS (PARTITION BY stock_code, trade_day ORDER BY trade_time)
"""

STOCK_EOD_SQL = _PARSED_TICKS_CTE + """
SELECT stock_code, trade_day,
       arg_max(open, (realtime, seq)) AS open_price,
       arg_max(high, (realtime, seq)) AS high_price,
       arg_max(low, (realtime, seq)) AS low_price,
       arg_max(price, (realtime, seq)) AS close_price,
       arg_max(pre_close, (realtime, seq)) AS pre_close_price,
       arg_max(volume, (realtime, seq)) AS volume
FROM clean GROUP BY stock_code, trade_day
"""

RUNNING_HIGH_LOW_SQL = _PARSED_TICKS_CTE + """
SELECT stock_code, trade_day, CAST(trade_time AS INTEGER) AS trade_time,
       max(high) OVER w AS high, min(low) OVER w AS low
FROM last_ticks
WINDOW w AS (PARTITION BY stock_code, trade_day ORDER BY trade_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TICKS_PER_MINUTE_SQL = _PARSED_TICKS_CTE + """
SELECT trade_day, CAST(realtime // 100000 AS INTEGER) AS minute, count(*) AS ticks
FROM parsed GROUP BY ALL ORDER BY trade_day, minute
"""

TRADING_DAY_TICKS_SQL = _PARSED_TICKS_CTE + """
SELECT seq, stock_code, trade_day, realtime, state, pre_close, open, high, low, price, volume, amount
FROM clean
WHERE trade_day IN (SELECT trade_day FROM index_products WHERE valid = 1)
"""

EXTRACT_WATCH_LIST_SQL = """
SELECT seq, value FROM tick_feed
WHERE len(string_split(value, chr(1))) >= 5
  AND string_split(value, chr(1))[5] IN (SELECT stock_code FROM index_members)
"""

REPLAY_TICK_DUMP_SQL = """
SELECT seq,
       CASE WHEN len(string_split(value, chr(1))) >= 5 THEN string_split(value, chr(1))[5] END AS msg_key,
       value AS msg_value
FROM tick_feed
"""

TICK_TOPIC_REPLAY_SQL = f"""
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY seq, msg_value) AS pos, msg_value FROM ({REPLAY_TICK_DUMP_SQL})
"""

INDEX_CONSTITUENTS_SQL = """
SELECT p.trade_day, p.product_code, p.product_name, p.divisor, p.close_price, m.stock_code, m.adj_share
FROM index_products p
LEFT JOIN index_members m ON m.trade_day = p.trade_day AND m.product_code = p.product_code
WHERE p.valid = 1
"""

PREVIOUS_CLOSE_SQL = _PARSED_TICKS_CTE + """
, eod AS (SELECT DISTINCT stock_code, trade_day FROM clean)
SELECT e.stock_code, e.trade_day,
       (SELECT d.trade_dt FROM daily_bars d WHERE d.adjust_type = 0 AND d.stock_code = substr(e.stock_code, 1, 6)
          AND d.trade_dt < e.trade_day ORDER BY d.trade_dt DESC LIMIT 1) AS prev_trade_dt,
       (SELECT d.close FROM daily_bars d WHERE d.adjust_type = 0 AND d.stock_code = substr(e.stock_code, 1, 6)
          AND d.trade_dt < e.trade_day ORDER BY d.trade_dt DESC LIMIT 1) AS prev_close
FROM eod e
"""

# Brute force over the full (product x member x minute) grid. Divisions that
# must round half up at a fixed scale use scaled integers, since DuckDB
# divides decimals in floating point.
_INDEX_GRID_CTE = _PARSED_TICKS_CTE + """
, bars AS (
  SELECT stock_code, trade_day, trade_time, price, amount AS total_amount,
         amount - coalesce(lag(amount) OVER (PARTITION BY stock_code, trade_day ORDER BY trade_time), 0) AS amount
  FROM last_ticks
), members AS (
  SELECT m.*, (SELECT d.close FROM daily_bars d WHERE d.adjust_type = 0 AND d.stock_code = substr(m.stock_code, 1, 6)
                 AND d.trade_dt < m.trade_day ORDER BY d.trade_dt DESC LIMIT 1) AS prev_close
  FROM index_members m
), grid AS (
  SELECT p.product_code, p.product_name, p.trade_day, mi.trade_time, p.divisor, p.close_price
  FROM index_products p JOIN (SELECT DISTINCT trade_day, trade_time FROM bars) mi USING (trade_day)
  WHERE p.valid = 1
), member_minutes AS (
  SELECT g.*, m.adj_share, m.prev_close,
         coalesce((SELECT b.price FROM bars b WHERE b.stock_code = m.stock_code AND b.trade_day = g.trade_day
                     AND b.trade_time <= g.trade_time ORDER BY b.trade_time DESC LIMIT 1), m.prev_close, 0) AS carried,
         (SELECT b.amount FROM bars b WHERE b.stock_code = m.stock_code AND b.trade_day = g.trade_day
            AND b.trade_time = g.trade_time) AS minute_amount,
         (SELECT b.total_amount FROM bars b WHERE b.stock_code = m.stock_code AND b.trade_day = g.trade_day
            AND b.trade_time <= g.trade_time ORDER BY b.trade_time DESC LIMIT 1) AS latest_total
  FROM grid g LEFT JOIN members m ON m.trade_day = g.trade_day AND m.product_code = g.product_code
), levels AS (
  SELECT product_code, product_name, trade_day, trade_time, close_price AS pre_close,
         CAST(CAST((CAST(coalesce(sum(adj_share * carried), 0) * 10000 AS HUGEINT) * 20000000000 + CAST(divisor * 10000 AS HUGEINT))
                   // (2 * CAST(divisor * 10000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.0000001 AS DECIMAL(8,7)) AS DECIMAL(20,7)) AS price,
         CAST(coalesce(sum(minute_amount), 0) AS BIGINT) AS amount,
         CAST(coalesce(sum(latest_total), 0) AS BIGINT) AS total_amount,
         count(minute_amount) AS member_bars,
         count(*) FILTER (WHERE prev_close IS NOT NULL AND carried <> 0 AND carried > prev_close) AS rising,
         count(*) FILTER (WHERE prev_close IS NOT NULL AND carried <> 0 AND carried < prev_close) AS falling,
         count(*) FILTER (WHERE prev_close IS NOT NULL AND carried <> 0 AND carried = prev_close) AS flat
  FROM member_minutes GROUP BY product_code, product_name, trade_day, trade_time, close_price, divisor
)
"""

INDEX_MINUTE_SQL = _INDEX_GRID_CTE + """
SELECT product_code, product_name, trade_day, CAST(trade_time AS INTEGER) AS trade_time, price, pre_close,
       CAST(price - pre_close AS DECIMAL(20,7)) AS change,
       CAST(CASE WHEN pre_close <> 0 THEN
         CAST((CAST(price * 10000000 AS HUGEINT) * 20000 + CAST(pre_close * 10000000 AS HUGEINT))
              // (2 * CAST(pre_close * 10000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) - 1
       END AS DECIMAL(18,4)) AS gain,
       amount, total_amount
FROM levels
"""


INDEX_EOD_SQL = _INDEX_GRID_CTE + """
, eod AS (
  SELECT product_code, product_name, trade_day, any_value(pre_close) AS pre_close,
         arg_min(price, trade_time) FILTER (WHERE member_bars > 0 AND price > 0) AS open_raw,
         max(price) FILTER (WHERE member_bars > 0 AND price > 0) AS high_raw,
         min(price) FILTER (WHERE member_bars > 0 AND price > 0) AS low_raw,
         arg_max(price, trade_time) AS close_raw,
         arg_max(total_amount, trade_time) AS amount
  FROM levels GROUP BY product_code, product_name, trade_day
)
SELECT product_code, product_name, trade_day,
       CAST(coalesce(open_raw, pre_close) AS DECIMAL(20,7)) AS open_price,
       CAST(coalesce(high_raw, pre_close) AS DECIMAL(20,7)) AS high_price,
       CAST(coalesce(low_raw, pre_close) AS DECIMAL(20,7)) AS low_price,
       CAST(CASE WHEN close_raw <> 0 THEN close_raw ELSE pre_close END AS DECIMAL(20,7)) AS close_price,
       CAST(pre_close AS DECIMAL(20,7)) AS pre_close_price,
       CAST(1 AS DECIMAL(20,7)) AS adj_factor,
       CAST(amount AS BIGINT) AS amount
FROM eod
"""

INDEX_BREADTH_SQL = _INDEX_GRID_CTE + """
SELECT product_code, trade_day, CAST(trade_time AS INTEGER) AS trade_time, rising, falling, flat FROM levels
"""

EVENT_TIME_ADVANCE_SQL = _PARSED_TICKS_CTE + """
, timed AS (
  SELECT seq, stock_code, trade_day, realtime,
         CAST((realtime // 10000000) * 3600000 + ((realtime // 100000) % 100) * 60000
              + ((realtime // 1000) % 100) * 1000 + realtime % 1000 AS BIGINT) AS t
  FROM parsed
)
SELECT seq, stock_code, trade_day, realtime,
       t - max(t) OVER (PARTITION BY stock_code, trade_day ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS advance_ms
FROM timed
"""

TICK_REJECTS_SQL = """
WITH split_lines AS (SELECT seq, value, string_split(value, chr(1)) AS f FROM tick_feed)
SELECT seq, value, reject_reason FROM (
  SELECT seq, value,
         CASE WHEN len(f) < 21 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[4], '-?[0-9]+') THEN 'field_3_not_integer'
              WHEN NOT regexp_full_match(f[8], '-?[0-9]+') THEN 'field_7_not_integer'
              WHEN NOT regexp_full_match(f[9], '-?[0-9]+') THEN 'field_8_not_integer'
              WHEN NOT regexp_full_match(f[10], '-?[0-9]+') THEN 'field_9_not_integer'
              WHEN NOT regexp_full_match(f[11], '-?[0-9]+') THEN 'field_10_not_integer'
              WHEN NOT regexp_full_match(f[12], '-?[0-9]+') THEN 'field_11_not_integer'
              WHEN NOT regexp_full_match(f[13], '-?[0-9]+') THEN 'field_12_not_integer'
              WHEN NOT regexp_full_match(f[14], '-?[0-9]+') THEN 'field_13_not_integer'
              WHEN NOT regexp_full_match(f[20], '-?[0-9]+') THEN 'field_19_not_integer'
              WHEN NOT regexp_full_match(f[21], '-?[0-9]+') THEN 'field_20_not_integer'
         END AS reject_reason
  FROM split_lines
) WHERE reject_reason IS NOT NULL
"""

MINUTE_VWAP_SQL = _PARSED_TICKS_CTE + """
, bars AS (
  SELECT stock_code, trade_day, CAST(trade_time AS INTEGER) AS trade_time, price,
         volume - coalesce(lag(volume) OVER w, 0) AS volume,
         amount - coalesce(lag(amount) OVER w, 0) AS amount
  FROM last_ticks WINDOW w AS (PARTITION BY stock_code, trade_day ORDER BY trade_time)
)
SELECT stock_code, trade_day, trade_time, price, volume, amount,
       CASE WHEN volume > 0 THEN CAST(CAST(
         CASE WHEN amount >= 0 THEN (CAST(amount AS HUGEINT) * 20000 + volume) // (2 * volume)
              ELSE -((CAST(-amount AS HUGEINT) * 20000 + volume) // (2 * volume)) END
       AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS vwap
FROM bars
"""

LIMIT_TOUCHES_SQL = _PARSED_TICKS_CTE + """
, limits AS (
  SELECT seq,
         CASE WHEN regexp_full_match(f[17], '-?[0-9]+') THEN CAST(TRY_CAST(f[17] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) END AS upper_limit,
         CASE WHEN regexp_full_match(f[18], '-?[0-9]+') THEN CAST(TRY_CAST(f[18] AS DECIMAL(22,0)) / 10000 AS DECIMAL(18,4)) END AS lower_limit
  FROM split_lines
), t AS (
  SELECT c.*, l.upper_limit, l.lower_limit,
         coalesce(c.price >= l.upper_limit, false) AS up, coalesce(c.price <= l.lower_limit, false) AS down
  FROM clean c JOIN limits l USING (seq)
)
SELECT stock_code, trade_day, bool_or(up) AS touched_upper, bool_or(down) AS touched_lower,
       arg_min(realtime, (realtime, seq)) FILTER (WHERE up) AS first_upper_time,
       arg_min(realtime, (realtime, seq)) FILTER (WHERE down) AS first_lower_time,
       count(*) AS ticks
FROM t GROUP BY stock_code, trade_day
"""

INDEX_REALTIME_SQL = """
SELECT product_code, arg_max(trade_day, (trade_day, trade_time)) AS trade_day,
       arg_max(trade_time, (trade_day, trade_time)) AS trade_time,
       arg_max(price, (trade_day, trade_time)) AS price,
       arg_max(gain, (trade_day, trade_time)) AS gain
FROM (""" + INDEX_MINUTE_SQL + """) GROUP BY product_code
"""

MINUTE_CROSS_SECTION_SQL = """
SELECT trade_day, trade_time,
       map_from_entries(list(struct_pack(k := stock_code,
                                         v := struct_pack(price := price, gain := gain, volume := volume, amount := amount)))) AS quotes
FROM (""" + STOCK_MINUTE_BARS_SQL + """) GROUP BY trade_day, trade_time
"""
