"""tidemark: market-data analytics on Spark DataFrames.

Raw A-share ticks become minute bars, end-of-day rows and share-weighted
index levels, in batch or as a stream. Daily history feeds technical
indicators, screens and rebalance lists. Keyed tables are kept with
upserts and incremental reads. Every job is a DataFrame-to-DataFrame
function; see ``tidemark.plans`` for ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
