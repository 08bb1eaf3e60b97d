"""Visit events: tagging each visit with the control value in force at its event time.

The lookup has no key, so a plain as-of join would gather every event into
one window. Instead events are cut into one-minute buckets: inside a bucket
a window carries the newest control forward, and the control in force when
a bucket opens comes from a small table with one row per bucket that holds
a control. That table is ordered globally, but it is bounded by the number
of minutes in the span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 60_000


def with_latest_control(events: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each visit with the value of the newest control at or before its event_ms (ties: greater event_id)."""
    ctrl = events.where(F.col("kind") == "control").select(
        "event_id", "event_ms", F.col("region").alias("_value")
    )
    visits = events.where(F.col("kind") == "visit").select("event_id", "user_name", "region", "event_ms")
    bucket = F.floor(F.col("event_ms") / bucket_ms)
    ctrl_struct = F.struct("event_ms", "event_id", "_value")

    # Newest control of each bucket.
    per_bucket = ctrl.groupBy(bucket.alias("_b")).agg(
        F.max_by(ctrl_struct, F.struct("event_ms", "event_id")).alias("_last")
    )
    c_type = per_bucket.schema["_last"].dataType

    stacked = visits.select(
        bucket.alias("_b"), "event_ms", F.lit(1).alias("_kind"), "event_id", "user_name", "region",
        F.lit(None).cast(c_type).alias("_c"),
    ).unionByName(
        ctrl.select(
            bucket.alias("_b"), "event_ms", F.lit(0).alias("_kind"), "event_id",
            F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("string").alias("region"),
            ctrl_struct.alias("_c"),
        )
    )
    w = (
        Window.partitionBy("_b")
        .orderBy("event_ms", "_kind", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = stacked.withColumn("_in_bucket", F.last("_c", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    # Control in force when each bucket opens: one row per minute that has events.
    carry_w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    minutes = visits.select(bucket.alias("_b")).unionByName(per_bucket.select("_b")).distinct()
    opening = minutes.join(per_bucket, "_b", "left").select(
        "_b", F.last("_last", ignorenulls=True).over(carry_w).alias("_open")
    )
    out = tagged.join(opening, "_b", "left")
    return out.select(
        "event_id", "user_name", "region", "event_ms",
        F.coalesce("_in_bucket", "_open")["_value"].alias("control"),
    )
