"""Token alignment, fill-in-the-middle texts and vector search against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.alignment import ByteVocabulary, Incidence, PieceVocabulary, align, count_links, product, transposed
from tidemark.llm.infilling import CharIndex, draws, fill_in_middle, restored
from tidemark.llm.jobs import vocabulary_path
from tidemark.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, `__block` string, `__row` int, links string, form int"
BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    letters = "abcdefgh    \n,.é漢😀"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 400))) for _ in range(40)]
    texts += [None, "", " ", "\n", "a", "😀", "é" * 50, "a<|endoftext|>b", "mark <S> inside", "<P", "S>x", "1234567 12"]
    texts += ["a▁b", " " * 25_000 + "end", "word " * 30_000, texts[0], texts[0]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", 5, "kept?", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_product_of_incidence_matrices():
    draw = np.random.default_rng(1)
    a, b = draw.random((7, 11)) < 0.3, draw.random((5, 11)) < 0.3

    def compressed(m):
        return Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1])

    places, values = product(compressed(a), transposed(compressed(b), 11))
    got = np.zeros((7, 5), int)
    got[np.repeat(np.arange(7), np.diff(places.starts)), places.columns] = values
    assert (got == a.astype(int) @ b.T.astype(int)).all()


def plain_alignment(a: ByteVocabulary, b: PieceVocabulary, text: str | None):
    """Links and written groups by walking both token lists; none where a text isn't given back."""
    whole = (" " + (text or "")).encode()
    if not text:
        return 0, 0, 0, 0, [], ""
    ids = a.slow.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    contents = [[v.contents[i] for i in x] for v, x in zip((a, b), ids)]
    if any(b"".join(c) != whole for c in contents):
        return 0, 0, 0, 0, [], ""
    owners = [[k for k, token in enumerate(c) for _ in token] for c in contents]
    links = [(ids[0][x], ids[1][y]) for x, y in dict.fromkeys(zip(*owners))]
    ends = [set(np.cumsum([len(token) for token in c]).tolist()) for c in contents]
    cuts, groups, shared = sorted({0} | ends[0] & ends[1]), [], 0
    for start, end in zip(cuts, cuts[1:]):
        sides = [list(dict.fromkeys(o[start:end])) for o in owners]
        groups.append("|".join(",".join(str(x[k]) for k in side) for x, side in zip(ids, sides)))
        shared += len(sides[0]) * len(sides[1])
    return len(ids[0]), len(ids[1]), len(groups), shared, links, ";".join(groups)


def test_alignment_and_link_counts(docs):
    paths = vocabulary_path(BYTES), vocabulary_path(PIECES)
    a, b = ByteVocabulary(Path(paths[0]).read_bytes()), PieceVocabulary(Path(paths[1]).read_bytes())
    want = {i: plain_alignment(a, b, t) for i, t in enumerate(made_up_texts())}
    counts = Counter(link for *_, links, _ in want.values() for link in links)
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    got = {r.doc_id: r for r in count_links(align(docs, *paths)).collect()}
    assert len(got) == len(want) and want[0][4] and not want[made_up_texts().index("a▁b")][4]
    for i, (*numbers, links, groups) in want.items():
        r = got[i]
        assert [r.n_a, r.n_b, r.n_groups, r.n_shared, r.groups] == [*numbers, groups]
        assert r.n_links == len(links) and r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert (r["__block"], r["__row"]) == ("own", 5)


def test_alignment_of_nothing(spark, docs):
    paths = vocabulary_path(BYTES), vocabulary_path(PIECES)
    assert count_links(align(docs.limit(0), *paths)).isEmpty()
    only_null = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert len({r.part for r in align(docs, *paths).collect()}) > 1
    assert count_links(align(only_null, *paths)).select("n_a", "n_links", "count_sum", "groups").first() == (0, 0, 0, "")


def test_char_index():
    for text in ("", "plain", "é", "aé漢😀b", "😀😀x"):
        index = CharIndex(np.frombuffer(text.encode(), np.uint8))
        at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
        assert (index.to_bytes(np.arange(len(at))) == at).all() and (index.to_chars(at) == np.arange(len(at))).all()


def test_fill_in_middle(docs):
    made = fill_in_middle(docs)
    back = {r.doc_id: r for r in made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(made_up_texts()):
        text, r, drawn = text or "", back[i], draws(1, i)
        first, second = sorted(d % (len(text) + 1) for d in drawn[:2])
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if not text or "<S>" in text or drawn[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif drawn[3] % 100 < 20:
            want = ("spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert (r.n, r.back, r.links) == (len(text), text, "kept?")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"} and fill_in_middle(docs.limit(0)).isEmpty()


def test_null_keys_draw_alike(spark):
    rows = spark.createDataFrame([(None, "some text")] * 2, "doc_id long, text string")
    assert len({tuple(r) for r in fill_in_middle(rows).collect()}) == 1


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(150, 6)).round(2)
    vectors[::3] = vectors[0]  # a third of all rows are one vector
    vectors[7] *= 1e6
    vectors[8] *= 1e-300
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    rows += [(200 + 10 * i, v, "x") for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), "x"), (300, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string").repartition(3)
    for blocks in ({}, {"query_block": 4, "candidate_block": 2}):
        got = {}
        for r in nearest(table, F.col("vec_id") % 10 == 0, k=5, **blocks).collect():
            got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
        assert sorted(got) == list(range(0, 150, 10))
        for query, found in got.items():
            scores = (vectors * vectors[query]).sum(axis=1)
            best = sorted((i for i in range(150) if i != query), key=lambda i: (-scores[i], i))[:5]
            assert [found[k + 1] for k in range(5)] == [(i, pytest.approx(scores[i])) for i in best]


def test_fewer_vectors_than_asked(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert nearest(rows, F.col("vec_id") == 0).collect() == [(0, 1, 1, 2.0)]
    assert nearest(rows.limit(0), F.lit(True)).isEmpty() and nearest(rows.limit(1), F.lit(True)).isEmpty()
