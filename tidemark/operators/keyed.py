"""Keyed record tables on plain Parquet: precombine, upsert, delete, overwrite, incremental reads.

A keyed table is a DataFrame with a record key, an ordering column, a
partition column and a ``_commit`` column naming the commit that wrote each
row. Applying a change batch is an anti join plus a union, which Spark plans
as a shuffle on the key. Replaying a whole change log is done set-wise: the
last event of each key decides the final row, which is what applying the
commits one after another would leave, without a driver loop over commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.versioned import VersionedTable

RECORD_COLUMNS = ("id", "name", "age", "loc", "data_dt")
WRITE_OPS = ("insert", "upsert", "insert_overwrite")


PRECOMBINE_ORDER = ("data_dt", "age", "name", "loc")


def precombine(df: DataFrame, keys: Sequence[str], order: Sequence[str] = PRECOMBINE_ORDER) -> DataFrame:
    """Keep one row per key within a batch: the greatest by ``order``, NULL counting as smallest.

    A ``max_by`` aggregate, combined map-side, so a key repeated in a third
    of a batch still costs one row per task before the shuffle. Exact
    repeats collapse.
    """
    cols = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary-key merge: an incoming row replaces the stored row with the same key."""
    return target.join(updates.select(*keys).distinct(), list(keys), "left_anti").unionByName(updates)


def upsert_partitioned(target: DataFrame, updates: DataFrame, keys: Sequence[str], part: str,
                       order: Sequence[str] = PRECOMBINE_ORDER) -> DataFrame:
    """Precombine a batch, then upsert it keyed by ``keys`` within each ``part`` partition.

    Keys are unique only within a partition, so a record that moves to
    another partition leaves its old row in place.
    """
    batch = precombine(updates, [*keys, part], order)
    return upsert(target, batch.select(*target.columns), [*keys, part])


def delete_keys(target: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove stored rows matching a delete on all key columns."""
    return target.join(deletes.select(*keys).distinct(), list(keys), "left_anti")


def overwrite_partitions(target: DataFrame, rows: DataFrame, part: str) -> DataFrame:
    """Replace only the partitions present in ``rows``; other partitions stay untouched."""
    parts = rows.select(part).distinct()
    return target.join(parts, part, "left_anti").unionByName(rows)


def snapshot(changes: DataFrame, keys: Sequence[str], commit_col: str = "_commit") -> DataFrame:
    """Latest version of every record: the row with the greatest commit per key."""
    cols = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.col(commit_col))
    return changes.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def list_commits(changes: DataFrame, commit_col: str = "commit_time") -> DataFrame:
    """Distinct commits, newest first, with rank 1 for the newest.

    The distinct step shrinks the data to one row per commit before the
    global ranking, so only commit metadata meets in the ranking task.
    """
    commits = changes.select(F.col(commit_col).alias("commit_time")).distinct()
    return commits.withColumn("rank", F.row_number().over(Window.orderBy(F.col("commit_time").desc())).cast("int"))


def changes_since(table: DataFrame, commit: str | None, commit_col: str = "_commit") -> DataFrame:
    """Rows written strictly after ``commit``; none when there is no such commit."""
    if commit is None:
        return table.limit(0)
    return table.where(F.col(commit_col) > F.lit(commit))


def first_commit(changes: DataFrame) -> DataFrame:
    """Initial bulk load: the oldest commit's rows, precombined per id."""
    oldest = changes.agg(F.min("commit_time").alias("commit_time"))
    rows = changes.join(oldest, "commit_time", "left_semi")
    return precombine(rows, ["id"]).select(*RECORD_COLUMNS, F.col("commit_time").alias("_commit"))


def replay_upsert(changes: DataFrame) -> DataFrame:
    """Final table keyed by id after applying every commit in order.

    Each commit is precombined per id; a key's last commit decides: a write
    leaves its row, a delete leaves nothing, whatever partition it names.
    """
    per_commit = precombine(changes, ["commit_time", "id"])
    last = F.max_by(F.struct(*[c for c in RECORD_COLUMNS if c != "id"], "op", "commit_time"), F.col("commit_time"))
    final = per_commit.groupBy("id").agg(last.alias("r"))
    return final.where(F.col("r.op") != "delete").select(
        "id", "r.name", "r.age", "r.loc", "r.data_dt", F.col("r.commit_time").alias("_commit")
    )


def replay_upsert_partitioned(changes: DataFrame) -> DataFrame:
    """Final table keyed by (id, loc) after applying every commit in order.

    Writes replace the same (id, loc); deletes remove only the same (id, loc);
    an ``insert_overwrite`` commit first empties every partition it names. A
    row survives when its key's last event is a write no older than the
    newest overwrite of its partition.
    """
    per_commit = precombine(changes, ["commit_time", "id", "loc"])
    last = F.max_by(F.struct("name", "age", "data_dt", "op", "commit_time"), F.col("commit_time"))
    final = per_commit.groupBy("id", "loc").agg(last.alias("r"))
    wipes = (
        changes.where(F.col("op") == "insert_overwrite")
        .groupBy("loc")
        .agg(F.max("commit_time").alias("_wiped_at"))
    )
    kept = final.join(wipes, "loc", "left").where(
        (F.col("r.op") != "delete")
        & (F.col("_wiped_at").isNull() | (F.col("r.commit_time") >= F.col("_wiped_at")))
    )
    return kept.select("id", "loc", "r.name", "r.age", "r.data_dt", F.col("r.commit_time").alias("_commit"))


CHANGE_FILE_SCHEMA = "id long, name string, age long, loc string, data_dt string, op string, commit_time string"


def record_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored record table keyed by id and loc, partitioned by loc."""
    schema = "id long, loc string, name string, age long, data_dt string, _commit string"
    return VersionedTable(spark, path, schema, ["id", "loc"], F.col("loc"))


def emptied_locs(changes: DataFrame) -> DataFrame:
    """For each loc and commit: whether the commit ``empties`` the loc, and the next one after it that does, ``emptied``."""
    commits = changes.groupBy("loc", "commit_time").agg(F.bool_or(F.col("op") == "insert_overwrite").alias("empties"))
    later = Window.partitionBy("loc").orderBy(F.desc("commit_time")).rowsBetween(Window.unboundedPreceding, -1)
    return commits.withColumn("emptied", F.min(F.when(F.col("empties"), F.col("commit_time"))).over(later))


def commit_steps(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Keys that each commit inserts, updates and deletes in each loc, without applying the commits one by one.

    ``events`` has one row per commit, id and loc, with the columns of
    ``emptied_locs``. A key is there before an event if its event before that,
    or its ``stored`` row, was a write and no commit in between emptied the
    loc; if one did, the key counts as deleted by that commit.
    """
    first_emptied = F.min(F.when(F.col("empties"), F.col("commit_time"))).alias("emptied")
    locs = events.select("loc", "commit_time", "empties").distinct().groupBy("loc").agg(first_emptied)
    known = stored.select("id", "loc", F.lit("").alias("commit_time"), F.lit("stored").alias("op")).join(F.broadcast(locs), "loc")
    key = Window.partitionBy("id", "loc").orderBy("commit_time")
    seen = known.unionByName(events.select("id", "loc", "commit_time", "op", "emptied")).withColumns({
        "after": F.lead("commit_time").over(key), "op_before": F.lag("op").over(key), "emptied_before": F.lag("emptied").over(key)
    })
    lost_before = F.coalesce(F.col("emptied_before") < F.col("commit_time"), F.lit(False))
    there = F.coalesce(F.col("op_before") != "delete", F.lit(False)) & ~lost_before
    writes, deletes = F.col("op").isin(*WRITE_OPS), F.col("op") == "delete"

    def step(commit: Column, inserted: Column, updated: Column, deleted: Column) -> Column:
        counts = {"inserted": inserted, "updated": updated, "deleted": deleted}
        return F.struct(commit.alias("commit"), *[c.cast("long").alias(name) for name, c in counts.items()])

    own = F.when(F.col("op") != "stored", step(F.col("commit_time"), writes & ~there, writes & there, deletes & there))
    wiped = F.col("emptied").isNotNull() & (F.col("after").isNull() | (F.col("emptied") < F.col("after")))
    lost = F.when(~deletes & wiped, step(F.col("emptied"), F.lit(0), F.lit(0), F.lit(1)))
    return (
        seen.select("loc", F.explode(F.array_compact(F.array(own, lost))).alias("step")).select("loc", "step.*")
        .groupBy("commit", "loc").agg(*[F.sum(c).alias(c) for c in ("inserted", "updated", "deleted")])
    )


def load_commits(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Apply every commit of ``changes`` that the record table doesn't have, oldest first; returns ``commit_report``.

    A commit is precombined per key. Its writes and deletes apply to the same
    id and loc; an ``insert_overwrite`` row first empties its loc. All waiting
    commits together become one version of the table, written in one pass over
    the partitions that they name, so a long backlog costs no more passes than
    a single commit. A load that stops leaves none of them, and runs again.
    """
    waiting = changes.where(~F.col("commit_time").isin(list(table.applied())))
    landed = {r.commit_time: r.n for r in waiting.groupBy("commit_time").agg(F.count(F.lit(1)).alias("n")).collect()}
    if landed:
        # Sent to every task: a join by loc would leave all rows of a loc, and all later steps on them, to one task.
        emptied = F.broadcast(emptied_locs(waiting))
        events = precombine(waiting, ["commit_time", "id", "loc"]).join(emptied, ["commit_time", "loc"], "left").persist()
        last = F.max_by(F.struct("name", "age", "data_dt", "op", F.col("commit_time").alias("_commit"), "emptied"), "commit_time")
        latest = events.groupBy("id", "loc").agg(last.alias("r"), F.bool_or("empties").alias("_wipes"))
        table.upsert(
            max(landed), latest.select("id", "loc", "r.*", "_wipes"),
            gone=(F.col("op") == "delete") | F.col("emptied").isNotNull(), wipes=F.coalesce("_wipes", F.lit(False)),
            rows_read=landed, steps=commit_steps(table.read(), events),
        )
        events.unpersist()
    return commit_report(table)


def commit_report(table: VersionedTable) -> DataFrame:
    """Per commit: rows read, keys inserted, updated and deleted, partitions with any of these, and rows stored after it."""
    done = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("inserted", "updated", "deleted")]
    touched = F.count_if(F.col("inserted") + F.col("updated") + F.col("deleted") > 0)
    per_commit = table.log().groupBy("version", "commit").agg(
        F.max("rows_read").alias("rows_read"), *done, touched.alias("partitions_touched")
    )
    so_far = Window.orderBy("version", "commit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_commit.select(
        F.col("commit").alias("commit_time"), "rows_read", "inserted", "updated", "deleted", "partitions_touched",
        F.sum(F.col("inserted") - F.col("deleted")).over(so_far).alias("total_rows"),
    )


HISTORY_COLUMNS = ("id", "valid_from", "valid_to", "name", "age", "loc", "data_dt")
# Ids are dealt over so many partitions of the stored history.
HISTORY_PARTS = 64


def record_versions(events: DataFrame) -> DataFrame:
    """Versions of each id from its events, one per id and commit: written at ``valid_from``, in force until ``valid_to``.

    The next event of the id, write or delete, ends a version; a delete adds none.
    """
    following = F.lead("commit_time").over(Window.partitionBy("id").orderBy("commit_time"))
    return events.withColumn("valid_to", following).where(F.col("op") != "delete").select(
        "id", F.col("commit_time").alias("valid_from"), *HISTORY_COLUMNS[2:]
    )


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored history of records, keyed by id and the commit that wrote the version."""
    schema = "id long, valid_from string, valid_to string, name string, age long, loc string, data_dt string"
    return VersionedTable(spark, path, schema, ["id", "valid_from"], F.pmod(F.xxhash64("id"), F.lit(HISTORY_PARTS)))


def extend_history(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Add the commits of ``changes`` that are newer than the newest one stored, all at once, and return the history.

    Of the stored versions only those still in force can change: a later write
    or delete of their id ends them.
    """
    newest = max(table.applied(), default="")
    new = precombine(changes.where(F.col("commit_time") > newest), ["commit_time", "id"])
    last = new.agg(F.max("commit_time")).first()[0]
    if last is not None:
        in_force = table.read().where("valid_to IS NULL").join(new.select("id").distinct(), "id", "left_semi").select(
            F.col("valid_from").alias("commit_time"), "id", "name", "age", "loc", "data_dt", F.lit("upsert").alias("op")
        )
        table.upsert(last, record_versions(new.unionByName(in_force)))
    return table.read()


def as_of_commit(history: DataFrame, commit: str) -> DataFrame:
    """The records as they were after ``commit``."""
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= commit)
    return history.where((F.col("valid_from") <= commit) & ~ended)
