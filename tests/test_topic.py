"""A replay to a file topic keeps the order per key, also when it stops half-way and goes on."""

from __future__ import annotations

import tempfile

import pytest

from tidemark.sources.topic import FileTopic

MESSAGES = "seq long, msg_key string, msg_value string"


def test_replay_that_stopped_goes_on_without_loss_or_repeats(spark, monkeypatch):
    rows = [(i * 3, [None, "a", "a", "b ", ""][i % 5], ["same", "\x01\t ", "", f"v{i}"][i % 4]) for i in range(200)]
    expected, sent = [], {}
    for _, key, value in rows:
        sent[key] = sent.get(key, 0) + 1
        expected.append((key, sent[key], value))
    source = spark.createDataFrame(rows[::-1], MESSAGES)
    path = tempfile.mkdtemp(prefix="topic-")
    assert FileTopic(spark, path).read().isEmpty()

    stopped, mark = FileTopic(spark, path), FileTopic._mark

    def stop_in_third(self, step, upto):
        if step == 2:
            raise KeyboardInterrupt
        mark(self, step, upto)

    with monkeypatch.context() as patch:
        patch.setattr(FileTopic, "_mark", stop_in_third)
        with pytest.raises(KeyboardInterrupt):
            stopped.publish(source, size=150, block=20)
    # The step that was not marked is written but does not count yet.
    assert stopped.read().count() == 100

    for _ in range(2):  # the second run finds nothing new
        FileTopic(spark, path).publish(source, size=170, block=20)
        assert sorted(map(tuple, FileTopic(spark, path).read().collect()), key=str) == sorted(expected, key=str)

    more = spark.createDataFrame([(10_000, "a", "late")], MESSAGES)
    FileTopic(spark, path).publish(source.union(more), size=150)
    assert ("a", sent["a"] + 1, "late") in set(map(tuple, FileTopic(spark, path).read().collect()))
