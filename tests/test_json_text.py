"""JSON text against Python's json module, which writes numbers and escapes the same way."""

from __future__ import annotations

import json
import random

from tidemark.functions.json_text import json_object
from tidemark.plans import feeds
from tidemark.sources.topic import FileTopic


def test_objects_match_the_json_module(spark):
    draw = random.Random(8)
    odd = [0.0, -0.0, 12.0, 1e16, 9999999999999998.0, 1e15, 0.0001, 0.00005, 1.2e16, 5e-324, 1e23, 2e-3, 8.41e21, float("inf"), float("-inf"), None]
    prices = [round(draw.uniform(1, 300), 2) for _ in range(3000)]
    changes = [(a - b) / b for a, b in zip(prices, prices[1:])]
    texts = ['a "b" \\ /', "*ST 万科Ａ", "\x00\x1f\x7f\b\f\n\r\t", "😀é", "", None]
    rows = [(texts[i % 6], x, i, [x, None, 1.5], None if i % 7 == 0 else [i]) for i, x in enumerate(odd + prices + changes)]
    df = spark.createDataFrame(rows, "name string, price double, n long, buy array<double>, volume array<long>")
    got = df.select("n", json_object(df.schema).alias("text")).collect()
    wrong = [(r.text, expected) for r in got if r.text != (expected := json.dumps(dict(zip(df.columns, rows[r.n]))))]
    assert not wrong, (len(wrong), wrong[:3])


def test_published_messages_hold_the_feed(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    topic = str(tmp_path / "topic")
    sent = {r.seq: r.message for r in feeds.snapshot_messages(spark, root, topic).collect()}
    fed = {r.seq: r.asDict() for r in feeds.snapshot_feed(spark, root).collect()}
    assert sent.keys() == fed.keys() and sent
    for seq, message in sent.items():
        name, text = message.split("\x01", 1)
        wanted = {k: v for k, v in fed[seq].items() if k != "seq"} | {"current_time": "2025-05-16 15:00:00.000000"}
        assert name == "ticker" and text == json.dumps(wanted)
    read = FileTopic(spark, topic).read().orderBy("pos").collect()
    assert [r.msg_value for r in read] == [sent[seq] for seq in sorted(sent)]
