"""Readers for the landed tables.

Each table is one Parquet dataset under a data folder. Readers select the
columns a job needs first, so the scan's ReadSchema stays narrow, and they
leave filters to the caller so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import table_path

# The tables a market-data folder holds.
MARKET_TABLES = (
    "tick_feed",
    "index_products",
    "index_members",
    "daily_bars",
    "vendor_daily",
    "listings",
    "trade_calendar",
    "fund_holdings",
    "quote_snapshots",
    "keyed_changes",
    "visit_log",
    "macro_monthly",
)


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of a data folder, optionally projecting columns at the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet path with column projection."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
