"""Pass over a table in the order of its ids, each row beside the one that follows, without one global sort."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.arrays import pieces, utf8


def with_next(
    docs: DataFrame,
    make: Callable[[pa.Array, pa.Array, pa.Array], pa.RecordBatch],
    schema: StructType | str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply ``make`` to ids, texts and the texts that follow them in descending order of the id.

    After the last row comes the first. Rows without an id come last; rows of
    one id are ordered by their text; a null text counts as empty.

    The ids are cut into ranges of like size, each sorted by itself. Each range
    also gets a copy of the first row of the next range, so that every row
    meets its successor and the texts are shuffled only once.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(f"`{key}`").alias("id"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63))).alias("exact"),
    ).withColumn("place", F.col("exact").cast("double"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    firsts = ranged.groupBy("range").agg(F.max("exact").alias("exact")).orderBy(F.desc("range")).collect()
    if not firsts:
        return spark.createDataFrame([], schema)
    follows = spark.createDataFrame(
        [(firsts[(i + 1) % len(firsts)]["exact"], r["range"]) for i, r in enumerate(firsts)], "exact long, range double"
    )
    copies = (
        ranged.where(F.col("exact").isin([r["exact"] for r in firsts]))
        .groupBy("exact")
        .agg(F.min("text").alias("text"))
        .join(follows, "exact")
        .select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "text", "exact", "range", F.lit(1).alias("copy"))
    )
    sent = (
        ranged.select("id", "text", "exact", "range", F.lit(0).alias("copy"))
        .unionByName(copies)
        .repartition(ranges // 4, "range")
        .sortWithinPartitions("range", "copy", F.desc("exact"), "text")
        .select("id", "text", "copy")
    )

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            offsets, _ = utf8(batch.column("text"))
            for i, j in pieces(offsets):
                part = batch.slice(i, j - i)
                if held is not None:
                    part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                held = part.slice(part.num_rows - 1)
                now, then = part.slice(0, part.num_rows - 1), part.slice(1)
                own = pa.compute.equal(now.column("copy"), 0)
                if now.num_rows:
                    yield make(
                        now.column("id").filter(own), now.column("text").filter(own), then.column("text").filter(own)
                    )

    return sent.mapInArrow(paired, schema)
