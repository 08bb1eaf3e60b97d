"""Stored tables: commits apply once and whole, touch only their partitions, and leave what a full replay gives."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.operators import keyed
from tidemark.operators.quote_store import QuoteStore, in_time
from tidemark.plans import quotes
from tidemark.sources import ticks as S
from tidemark.sources.tables import read_table

RECORDS = "id long, name string, age long, loc string, data_dt string, op string, commit_time string"


def new_path(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stored-"), name)


def files_below(path: str) -> dict[str, float]:
    found = (os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))
    return {f: os.path.getmtime(f) for f in found}


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def changes(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "keyed_changes").cache()


def replayed_in_memory(rows):
    """The report and the table from applying the commits to a dict, one after another."""
    table, report = {}, []
    for commit in sorted({r.commit_time for r in rows}):
        batch, before = [r for r in rows if r.commit_time == commit], dict(table)
        newest = {}
        for r in batch:
            order = [(x is not None, x) for x in (r.data_dt, r.age, r.name)]
            if (r.id, r.loc) not in newest or order > newest[r.id, r.loc][0]:
                newest[r.id, r.loc] = order, r
        wiped = {r.loc for r in batch if r.op == "insert_overwrite"}
        table = {k: v for k, v in table.items() if k[1] not in wiped}
        for key, (_, r) in newest.items():
            table.pop(key, None)
            if r.op != "delete":
                table[key] = r.name, r.age, r.data_dt, commit
        written = {k for k, (_, r) in newest.items() if r.op != "delete"}
        gone = before.keys() - table.keys()
        touched = {loc for _, loc in written | gone}
        report.append((
            commit, len(batch), len(written - before.keys()), len(written & before.keys()), len(gone), len(touched), len(table)
        ))
    return report, table


def test_commits_load_like_a_replay(spark, changes):
    path, rows = new_path("records"), changes.collect()
    commits = sorted({r.commit_time for r in rows})
    table = keyed.record_table(spark, path)
    keyed.load_commits(table, changes.where(F.col("commit_time") <= commits[len(commits) // 2]))
    got = keyed.load_commits(table, changes)  # goes on after the newest commit
    report, final = replayed_in_memory(rows)
    assert sorted(map(tuple, got.collect())) == report
    assert {(r.id, r.loc): (r.name, r.age, r.data_dt, r["_commit"]) for r in table.read().collect()} == final
    assert same_rows(keyed.replay_upsert_partitioned(changes), table.read())
    before = files_below(path)
    keyed.load_commits(table, changes)
    assert files_below(path) == before


def test_commits_that_empty_partitions_count_like_a_replay(spark):
    # Made up for the test: few keys and many commits, so that each loc is emptied between, before and after writes.
    ops = ("insert", "upsert", "delete", "upsert", "insert_overwrite", "upsert", "delete")
    rows = [(i * 5 % 7, f"n{i}", i % 9, f"l{i * i % 3}", f"d{i % 4}", ops[i * 11 % 13 % 7], f"{i // 6:02}") for i in range(180)]
    changes = spark.createDataFrame(rows, RECORDS).cache()
    table = keyed.record_table(spark, new_path("records"))
    keyed.load_commits(table, changes.where("commit_time < '11'"))
    got = keyed.load_commits(table, changes)
    report, final = replayed_in_memory(changes.collect())
    assert sorted(map(tuple, got.collect())) == report
    assert {(r.id, r.loc): (r.name, r.age, r.data_dt, r["_commit"]) for r in table.read().collect()} == final


def test_the_task_that_writes_the_log_does_not_count_the_keys(spark):
    path = new_path("records")
    table = keyed.record_table(spark, path)
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long")
    steps = spark.range(0, 40, 1, 4).select(
        F.lit("1").alias("commit"), F.col("id").cast("string").alias("loc"), task("id").alias("inserted"),
        F.lit(0).cast("long").alias("updated"), F.lit(0).cast("long").alias("deleted"),
    )
    batch = spark.createDataFrame([(1, "x", "a", 5, "d", "1")], "id long, loc string, name string, age long, data_dt string, _commit string")
    table.upsert("1", batch, steps=steps)
    assert len({r.inserted for r in table.log().where("part IS NOT NULL").collect()}) == 4
    assert len(files_below(f"{path}/log")) == 1


def test_a_commit_leaves_other_partitions_alone(spark):
    def rows(commit, *records):
        return spark.createDataFrame([(*r, commit) for r in records], RECORDS)

    path = new_path("records")
    table = keyed.record_table(spark, path)
    first = rows("1", (1, "a", 5, "001", "d", "insert"), (2, "b", None, "", "d", "insert"), (3, "c", 7, "x/y=é", "d", "insert"))
    keyed.load_commits(table, first)
    before = files_below(f"{path}/data")
    keyed.load_commits(table, rows("2", (1, "new", 6, "001", "e", "upsert"), (9, None, None, "", "e", "delete")))
    added = files_below(f"{path}/data").keys() - before.keys()
    assert before.items() <= files_below(f"{path}/data").items()
    assert {os.path.basename(os.path.dirname(f)) for f in added} == {"part=p303031", "part=p"}
    assert sorted((r.id, r.loc, r.name) for r in table.read().collect()) == [(1, "001", "new"), (2, "", "b"), (3, "x/y=é", "c")]
    assert [r.name for r in table.read(as_of=1).where("id = 1").collect()] == ["a"]


def test_an_unfinished_commit_is_not_seen_and_is_made_again(spark):
    path = new_path("records")
    table = keyed.record_table(spark, path)
    rows = spark.createDataFrame([(1, "a", 5, "x", "d", "insert", "1")], RECORDS)
    # Made up for the test: files of a commit that stopped before its log entry.
    rows.limit(1).selectExpr("99L AS id", "loc", "'inserted' AS _change", "'p78' AS part").write.partitionBy("part").parquet(
        f"{path}/data/version=1"
    )
    assert table.read().isEmpty()
    keyed.load_commits(table, rows)
    assert [r.id for r in table.read().collect()] == [1]


def test_record_history(spark, changes):
    path = new_path("history")
    table = keyed.history_table(spark, path)
    commits = sorted(r[0] for r in changes.select("commit_time").distinct().collect())
    middle = commits[len(commits) // 2]
    keyed.extend_history(table, changes.where(F.col("commit_time") <= middle))
    history = keyed.extend_history(table, changes).cache()
    assert same_rows(keyed.record_versions(keyed.precombine(changes, ["commit_time", "id"])), history)
    records = ["id", "name", "age", "loc", "data_dt"]
    assert same_rows(keyed.replay_upsert(changes).select(*records), history.where("valid_to IS NULL"))
    past = keyed.replay_upsert(changes.where(F.col("commit_time") <= middle))
    assert same_rows(past.select(*records), keyed.as_of_commit(history, middle))
    before = files_below(path)
    keyed.extend_history(table, changes)
    assert files_below(path) == before


def test_history_has_a_gap_after_a_delete(spark):
    events = [(1, "a", 1, "x", "d", "insert", "1"), (1, None, None, "y", "d", "delete", "2"), (1, "a", 1, "x", "d", "upsert", "4"),
              (2, None, None, "x", "d", "delete", "3")]
    history = keyed.extend_history(keyed.history_table(spark, new_path("history")), spark.createDataFrame(events, RECORDS))
    assert sorted((r.id, r.valid_from, r.valid_to or "") for r in history.collect()) == [(1, "1", "2"), (1, "4", "")]


def test_late_ticks_correct_all_tables(spark, data_dir):
    root, store = f"{data_dir}/sf0.01", new_path("quotes")
    got = quotes.late_tick_corrections(spark, root, store).cache()
    jobs = {"stock_minute_bars": quotes.stock_minute_bars, "stock_eod": quotes.stock_eod,
            "index_minute": quotes.index_minute, "index_eod": quotes.index_eod}
    tables = QuoteStore(spark, store, *[read_table(spark, root, "index_products")] * 3)
    for name, job in jobs.items():
        assert same_rows(job(spark, root), tables.read(name)), name
    ticks = S.clean_ticks(read_table(spark, root, "tick_feed"), carry=["received_at"])
    first = {tuple(r)[:3]: r for r in B.stock_minute_bars(B.minute_last(ticks.where(in_time()))).collect()}
    final = {tuple(r)[:3]: r for r in tables.read("stock_minute_bars").select(*next(iter(first.values())).__fields__).collect()}
    changed = {k: r for k, r in final.items() if first.get(k) != r}
    assert changed and {tuple(r)[:3] for r in got.collect()} == changed.keys()
    for r in got.collect():
        old, new = first.get(tuple(r)[:3]), changed[tuple(r)[:3]]
        assert (r.first_price, r.first_volume, r.first_amount) == ((old.price, old.volume, old.amount) if old else (None,) * 3)
        assert (r.price, r.volume, r.amount, r.total_volume) == (new.price, new.volume, new.amount, new.total_volume)
    before = files_below(store)
    assert same_rows(got, quotes.late_tick_corrections(spark, root, store))
    assert files_below(store) == before
