"""Text files: what is written as lines comes back as it was, in order, and unusable rows are set aside."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.text import numbered_lines, write_key_values
from tidemark.plans.batch import series_reload_list
from tidemark.sources.files import read_lines


def test_lines_of_a_sorted_write_keep_their_order_across_files(spark):
    out = tempfile.mkdtemp(prefix="lines-")
    odd = ['"quoted"', "back\\slash", " spaces ", "tab\there", "return\rinside", "", "\x0b\x00"]
    rows = [(f"{i:04d}{odd[i % len(odd)]}", odd[i * 3 % len(odd)]) for i in range(500)]
    df = spark.createDataFrame(rows[::-1], "key string, value string").repartitionByRange(5, "key")
    for _ in range(2):  # the second write replaces the first
        write_key_values(df.sortWithinPartitions("key"), out, "key", "value")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")  # several tasks read each file
        got = numbered_lines(read_lines(spark, out)).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == [(i + 1, f"{k}\t{v}") for i, (k, v) in enumerate(rows)]


def test_missing_empty_and_repeated_months_are_listed_and_bad_days_set_aside(spark):
    lines = [
        "A\x0120231130\x011.5", "A\x0120240229\x01NaN", "A\x0120240331\x01", "A\x0120240331\x012", "A\x0120240430\x013",
        "A\x0120240230\x019", "A\x01soon\x019", ' a"\x0120240131\x01', "TD1\x0120240131\x01", "td1\x0120240131\x01NaN",
        "\x0120240131\x011", "\x0120240131\x011",
    ]
    landed, bad = (tempfile.mkdtemp(prefix=p) for p in ("series-", "bad-"))
    with open(os.path.join(landed, "part.txt"), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    got = sorted(map(tuple, series_reload_list(spark, landed, bad).collect()))
    assert got == [
        ("", 202401, 2, "repeated"), (' a"', 202401, 1, "empty"), ("A", 202312, 0, "missing"), ("A", 202401, 0, "missing"),
        ("A", 202402, 1, "empty"), ("A", 202403, 2, "repeated"), ("td1", 202401, 1, "empty"),
    ]
    assert {r.day for r in spark.read.parquet(bad).select(F.col("day")).collect()} == {"20240230", "soon"}
