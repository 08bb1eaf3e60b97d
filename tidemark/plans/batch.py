"""General batch jobs: series audits, word counts, sorts and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import text_day_date
from tidemark.operators import audit, text
from tidemark.operators import relational as rel
from tidemark.session import run_folder
from tidemark.sources.files import read_delimited, read_lines
from tidemark.sources.tables import read_table

# Date range and threshold of the limit-up count.
LIMIT_UP_FROM, LIMIT_UP_TO, LIMIT_UP_PCT = 20250101, 20250530, 9.9


def _series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "macro_monthly", ["code", "day", "value"])


def completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.monthly_gaps(_series(spark, root))


def failing_series_count(spark: SparkSession, root: str) -> DataFrame:
    """How many monthly series fail the completeness audit."""
    return audit.failing_series_count(completeness_audit(spark, root))


SERIES_FILE_SCHEMA = "code string, day string, value double"


def series_reload_list(spark: SparkSession, files: str, quarantine: str) -> DataFrame:
    """Months of each landed monthly series that must be loaded again, daily (TD) series aside.

    ``files`` holds text with code, day and value between \\x01. Rows whose day
    is no calendar date go to ``quarantine``.
    """
    rows = read_delimited(spark, files, SERIES_FILE_SCHEMA, "\x01").withColumn("code", F.coalesce("code", F.lit("")))
    dated = text_day_date("day").isNotNull()
    rows.where(~dated).write.mode("overwrite").parquet(quarantine)
    kept = rows.where(dated & ~F.col("code").startswith("TD"))
    return audit.months_to_reload(kept.withColumn("day", F.col("day").cast("int")))


def yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.yearly_counts(_series(spark, root))


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    return audit.distinct_series(_series(spark, root))


def series_rows(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """All rows of one series (default: the smallest code) in date order."""
    series = _series(spark, root)
    if code is not None:
        return audit.series_rows(series, code)
    rows = series.join(audit.smallest_code(series), "code", "left_semi")
    return audit.series_rows(rows, F.col("code")).select("pos", "code", "day", "value")


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", ["text"])


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_texts(spark, root))


def word_count_single_space(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count_single_space(_texts(spark, root))


PAIR_ORDER = ["key", "value", "doc_id", "line_no"]


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return text.line_pairs(read_table(spark, root, "documents", ["doc_id", "text"]), id_col="doc_id")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """All (key, value) pairs of document lines sorted by key, then value, numbered from 1.

    Equal pairs are ordered by document and line, which lets the range
    partitioner spread a repeated pair over several tasks.
    """
    return text.with_position(_pairs(spark, root), PAIR_ORDER).select("pos", "key", "value")


def word_count_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The text lines that word counts and sorted pairs leave as files under ``out``, read back.

    Another run replaces them. Lines of sorted pairs come with their position.
    """
    out = out or run_folder(spark, "key_values")
    text.write_key_values(word_count(spark, root), f"{out}/word_count", "word", "cnt")
    text.write_key_values(_pairs(spark, root).orderBy(*PAIR_ORDER), f"{out}/sort_by_key", "key", "value")
    counts = read_lines(spark, f"{out}/word_count").select(F.lit(None).cast("long").alias("pos"), "value")
    pairs = text.numbered_lines(read_lines(spark, f"{out}/sort_by_key"))
    return counts.withColumn("job", F.lit("word_count")).unionByName(pairs.withColumn("job", F.lit("sort_by_key"))).select(
        "job", "pos", F.col("value").alias("line")
    )


def write_word_counts(spark: SparkSession, root: str, dest: str) -> None:
    """Word counts as ``word \t count`` text lines at ``dest``, replacing earlier output."""
    text.write_key_values(word_count(spark, root), dest, "word", "cnt")


def write_sorted_pairs(spark: SparkSession, root: str, dest: str) -> None:
    """Key-sorted pairs as ``key \t value`` text lines at ``dest``, in order, replacing earlier output."""
    text.write_key_values(sort_by_key(spark, root).orderBy("pos"), dest, "key", "value")


def _daily(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "daily_bars", [*cols, "adjust_type"]).where(F.col("adjust_type") == 0).drop("adjust_type")


def top_days_per_month(spark: SparkSession, root: str) -> DataFrame:
    return rel.top_days_per_month(_daily(spark, root, ["stock_code", "trade_dt", "high"]))


def top_amount_per_day(spark: SparkSession, root: str) -> DataFrame:
    return rel.top_amount_per_day(_daily(spark, root, ["stock_code", "trade_dt", "amount"]))


def sorted_closes(spark: SparkSession, root: str) -> DataFrame:
    return rel.sorted_groups(_daily(spark, root, ["stock_code", "close"]), "stock_code", "close", "closes")


def conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    daily = _daily(spark, root, ["trade_dt", "chg_pct"])
    return audit.conditional_sum(
        daily,
        F.col("trade_dt").between(LIMIT_UP_FROM, LIMIT_UP_TO),
        F.col("chg_pct") >= LIMIT_UP_PCT,
        "limit_up_days",
    )


# Reference SQL (DuckDB); the tests compare the jobs above with these statements.

COMPLETENESS_AUDIT_SQL = """
SELECT code, start, "end", diff, ct FROM (
  SELECT code, min(day) AS start, max(day) AS "end", count(*) AS ct,
         CAST(12 * (max(day) // 10000 - min(day) // 10000) + ((max(day) // 100) % 100 - (min(day) // 100) % 100) + 1 AS INTEGER) AS diff
  FROM macro_monthly GROUP BY code
) WHERE ct <> diff AND NOT starts_with(code, 'TD')
"""

YEARLY_COUNTS_SQL = """
SELECT code, CAST(day // 10000 AS INTEGER) AS year, count(*) AS cnt FROM macro_monthly GROUP BY ALL
"""

DISTINCT_SERIES_SQL = """
SELECT count(DISTINCT code) AS n FROM macro_monthly
"""

SERIES_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY day) AS pos, code, day, value
FROM macro_monthly WHERE code = (SELECT min(code) FROM macro_monthly)
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_SINGLE_SPACE_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

TOP_DAYS_PER_MONTH_SQL = """
SELECT stock_code, month, CAST(rank AS INTEGER) AS rank, trade_dt, high FROM (
  SELECT stock_code, trade_dt // 100 AS month, trade_dt, high,
         row_number() OVER (PARTITION BY stock_code, trade_dt // 100 ORDER BY high DESC, trade_dt) AS rank
  FROM (SELECT stock_code, trade_dt, max(high) AS high FROM daily_bars WHERE adjust_type = 0 GROUP BY ALL)
) WHERE rank <= 2
"""

TOP_AMOUNT_PER_DAY_SQL = """
SELECT trade_dt, CAST(rank AS INTEGER) AS rank, stock_code, amount FROM (
  SELECT trade_dt, stock_code, amount,
         row_number() OVER (PARTITION BY trade_dt ORDER BY amount DESC, stock_code) AS rank
  FROM daily_bars WHERE adjust_type = 0
) WHERE rank <= 10
"""

SORTED_CLOSES_SQL = """
SELECT stock_code, list_sort(list(close)) AS closes FROM daily_bars WHERE adjust_type = 0 GROUP BY stock_code
"""

CONDITIONAL_SUM_SQL = """
SELECT CAST(sum(CASE WHEN chg_pct >= 9.9 THEN 1 ELSE 0 END) AS BIGINT) AS limit_up_days, count(*) AS rows_in_range
FROM daily_bars WHERE adjust_type = 0 AND trade_dt BETWEEN 20250101 AND 20250530
"""

SORT_BY_KEY_SQL = """
WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
), pieces AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM lines
)
SELECT row_number() OVER (ORDER BY p[1], p[2]) AS pos, p[1] AS key, p[2] AS value
FROM pieces WHERE len(p) >= 2
"""

WORD_COUNT_LINES_SQL = f"""
SELECT 'word_count' AS job, CAST(NULL AS BIGINT) AS pos, word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
UNION ALL
SELECT 'sort_by_key' AS job, pos, key || chr(9) || value AS line FROM ({SORT_BY_KEY_SQL})
"""
