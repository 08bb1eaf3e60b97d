"""An ordered, resumable message topic in shared files, for replays where no broker runs.

Messages are published in steps of consecutive source numbers. Each message
gets its key's next offset, as in a broker's partition that holds one key, so
the order per key can be read back from the topic alone. A step counts only once
it is marked as complete; one that stopped half-way is written again, so nothing
is lost or sent twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MESSAGE = "msg_key string, pos long, msg_value string"
MARK = "step int, upto long"
# Source numbers in a step, and in a block of it that one task numbers.
STEP, BLOCK = 100_000_000, 100_000


class FileTopic:
    """A topic at ``path`` with one publisher at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def published(self) -> tuple[int, int | None]:
        """How many steps are complete, and the last source number in them."""
        done = self._table("marks", MARK).agg(F.max("step"), F.max("upto")).first()
        return (0, None) if done[0] is None else (done[0] + 1, done[1])

    def _mark(self, step: int, upto: int) -> None:
        self.spark.createDataFrame([(step, upto)], MARK).write.mode("overwrite").parquet(f"{self.path}/marks/of={step}")

    def publish(self, messages: DataFrame, size: int = STEP, block: int = BLOCK) -> None:
        """Publish the (seq, msg_key, msg_value) rows that come after the last complete step, in seq order.

        Messages with the same seq follow each other by value. A null key is a
        key like any other. A frequent key is numbered block by block, by
        several tasks.
        """
        step, upto = self.published()
        while True:
            rest = messages if upto is None else messages.where(F.col("seq") > upto)
            first = rest.agg(F.min("seq")).first()[0]
            if first is None:
                return
            upto = first + size - 1
            self._write(rest.where(F.col("seq") <= upto), step, block)
            self._mark(step, upto)
            step += 1

    def _write(self, messages: DataFrame, step: int, block: int) -> None:
        messages = messages.withColumn("_block", F.floor(F.col("seq") / block))
        earlier = self._rows(step).groupBy("msg_key").agg(F.max("pos").alias("_sent"))
        sizes = messages.groupBy("msg_key", "_block").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("msg_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
        starts = starts.alias("s").join(earlier.alias("e"), F.expr("s.msg_key <=> e.msg_key"), "left").select(
            F.col("s.msg_key"), "_block", (F.col("_before") + F.coalesce("_sent", F.lit(0))).alias("_start")
        )
        within = F.row_number().over(Window.partitionBy("msg_key", "_block").orderBy("seq", "msg_value"))
        messages.withColumn("_at", within).alias("m").join(
            starts.alias("s"), F.expr("m.msg_key <=> s.msg_key AND m._block = s._block")
        ).select("m.msg_key", (F.col("_start") + F.col("_at")).alias("pos"), "msg_value").write.mode("overwrite").parquet(
            f"{self.path}/messages/step={step}"
        )

    def _rows(self, steps: int) -> DataFrame:
        return self._table("messages", f"{MESSAGE}, step int").where(F.col("step") < steps)

    def read(self) -> DataFrame:
        """All messages of complete steps: key, the message's number within its key from 1, and value."""
        return self._rows(self.published()[0]).select("msg_key", "pos", "msg_value")
