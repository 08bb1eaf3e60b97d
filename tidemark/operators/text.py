"""Token counts and key-sorted pairs over text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# Characters that separate words: space, tab, newline, carriage return, form feed.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """Case-sensitive counts of maximal runs of non-whitespace characters."""
    words = texts.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), WHITESPACE_RUN, -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_single_space(texts: DataFrame, col: str = "text") -> DataFrame:
    """Counts of tokens split at every single space; empty tokens are counted too."""
    words = texts.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def line_pairs(texts: DataFrame, col: str = "text", id_col: str | None = None) -> DataFrame:
    """(key, value) pairs: first and second space-separated piece of each line.

    Trailing spaces are dropped first (trailing empty pieces do not count);
    lines with fewer than two pieces are skipped. With ``id_col`` each pair
    also carries (``id_col``, ``line_no``), a unique tiebreak that lets a
    range-partitioned sort split even a heavily repeated pair.
    """
    base = texts.where(F.col(col).isNotNull())
    ids = [id_col] if id_col else []
    lines = base.select(*ids, F.posexplode(F.split(F.col(col), "\n", -1)).alias("line_no", "line"))
    pieces = lines.select(*ids, "line_no", F.split(F.regexp_replace("line", " +\\z", ""), " ", -1).alias("p"))
    keep = [*ids, "line_no"] if id_col else []
    return pieces.where(F.size("p") >= 2).select(F.get("p", 0).alias("key"), F.get("p", 1).alias("value"), *keep)


def with_position(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Sort globally and number the rows from 1 in that order.

    The sort range-partitions the rows; each row's position is its sorted
    partition's offset (a running sum over one count per partition, a table
    as small as the partition count) plus its index inside the partition,
    read from ``monotonically_increasing_id``. No task sees more than its own
    partition, and rows never leave the JVM. The tagged rows are checkpointed
    to the shared checkpoint folder first, so the counts and the positions
    come from one materialisation even if a stage is recomputed.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local + 1).cast("long").alias(name), *df.columns
    )


def key_values_text(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key \\t value`` lines, ready for a text sink."""
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_key_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write key, tab, value lines, replacing earlier output at ``path``."""
    key_values_text(df, key, value).write.mode("overwrite").text(path)


def numbered_lines(df: DataFrame) -> DataFrame:
    """(pos, value): lines of text files, numbered from 1 in the order in which one sorted write left them.

    ``df`` is a text read. Files follow each other by part number; a file that
    several tasks read keeps its order by where each task began.
    """
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("long")
    placed = df.select(
        "value", part.alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_line")
    )
    return with_position(placed, ["_file", "_block", "_line"]).select("pos", "value")
