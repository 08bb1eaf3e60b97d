"""Idempotent micro-batch sinks, and a keyed store whose size follows its keys.

``write_batch`` puts each micro-batch's rows into a folder of its own,
``<path>/batch_id=<n>``, and replaces that folder if the batch is replayed after
a restart, so at-least-once delivery never duplicates rows. ``KeyedStore`` keeps
only the newest row of each key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the batch's own folder (a replay replaces it)."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch store with their ``batch_id``; empty with ``schema`` before the first batch."""
    try:
        return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("int"))
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Newest row per key by ``order`` (a partial-aggregating ``max_by``)."""
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


# Batches between two merges of a keyed store.
MERGE_EVERY = 16


class KeyedStore:
    """The newest row of each key in a stream, by ``order``, in a folder that does not grow with the batches.

    A batch writes its rows to ``recent``, where twice ``every`` batches have
    room. Every ``every``-th batch merges them with the keys so far into one of
    two ``merged`` folders and then marks it as complete. What a batch replaces
    is thus never what readers, or a replay of the batch, still need; a reader
    has ``every`` batches of time to finish. Every batch must be added, in turn.
    With ``part``, a column of the key, readers that filter on it read only its folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[str],
                 part: str | None = None, every: int = MERGE_EVERY):
        self.spark, self.path, self.schema, self.every = spark, path.rstrip("/"), schema, every
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.keys, self.order, self.part = list(keys), list(order), part

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, slot int").parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, slot int")

    def _write(self, rows: DataFrame, name: str, slot: int) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.part and self.part in rows.columns:
            writer = writer.partitionBy(self.part)
        writer.parquet(f"{self.path}/{name}/slot={slot}")

    def _newest(self, marks: DataFrame) -> DataFrame:
        """Newest rows, from the last merge that ``marks`` lists and the batches since."""
        mark = max(marks.select("batch", "slot").collect(), default=(-1, -1))
        merged = self._table("merged", self.schema).where(F.col("slot") == mark[1])
        recent = self._table("recent", f"{self.schema}, batch long").where(F.col("batch") > mark[0])
        return latest_by_key(merged.select(*self.columns).unionByName(recent.select(*self.columns)), self.keys, self.order)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take in the rows of one batch; a batch that is replayed replaces what it wrote before."""
        batch = F.lit(batch_id).cast("long").alias("batch")
        self._write(rows.select(*self.columns, batch), "recent", batch_id % (2 * self.every))
        if batch_id % self.every == self.every - 1:
            slot = batch_id // self.every % 2
            earlier = self._table("marks", "batch long").where(F.col("batch") < batch_id)
            self._write(self._newest(earlier), "merged", slot)
            self._write(self.spark.range(1).select(batch), "marks", slot)

    def read(self) -> DataFrame:
        return self._newest(self._table("marks", "batch long")).select(*self.columns)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint; with ``available_now``
    it drains what is there and stops, which also suits a scheduled catch-up run."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset (a folder, or a single file's folder and name as a glob)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
