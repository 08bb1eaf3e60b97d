"""Group near-duplicate documents by weighted MinHash.

A document is a multiset of five-word shingles. Each shingle drives Poisson
processes over its weight: one over the first unit and one over each further
doubling, so that a heavy shingle costs little more than a light one, and equal
shingles bring equal points into every document. Each component of a signature
keeps the earliest point it meets; two signatures agree in a component with a
chance equal to the documents' weighted Jaccard similarity.

Documents that agree in a band of components become candidates, and candidates
are confirmed on the multisets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import mix, pieces, shingles, utf8, words
from tidemark.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 4
COMPONENTS = BANDS * ROWS
# Members of a bucket are compared in blocks of about this many bytes of shingles on either side.
BLOCK_BYTES = 4 << 20
NO_ID = 2**63 - 1


def weighted(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and how often the text has it."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[: len(row)])
    return row[new], hashes[new], np.diff(np.append(new, len(row)))


def signatures(row: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One row of ``COMPONENTS`` point names for each text; zeros for a text without shingles."""
    out, earliest = np.zeros(texts * COMPONENTS, np.uint64), np.full(texts * COMPONENTS, np.inf)
    levels = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    which = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    span = np.where(level > 0, low, 1.0)
    own, heavy = row[which], weight[which]
    seed = mix(hashes[which] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    time = np.zeros(len(which))
    # By this time most components are met. Then a process goes on only as long as it can bring an earlier point.
    until = np.log(COMPONENTS) / np.maximum(np.bincount(row, weight, texts), 1)
    active = np.arange(len(which))
    while len(active):
        going = active
        while len(going):
            seed[going] += np.uint64(0x9E3779B97F4A7C15)
            name = mix(seed[going])
            chance = ((name >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            when = time[going] = time[going] - np.log(chance) / (span[going] * COMPONENTS)
            more = mix(name)
            place = low[going] + span[going] * ((more >> np.uint64(12)).astype(np.float64) * 2.0**-52)
            slot = own[going] * COMPONENTS + (more % np.uint64(COMPONENTS)).astype(np.int64)
            first = (place < heavy[going]) & (when < earliest[slot])
            slot, met = slot[first], when[first]
            np.minimum.at(earliest, slot, met)
            best = earliest[slot] == met
            out[slot[best]] = name[first][best]
            going = going[when <= until[own[going]]]
        latest = earliest.reshape(texts, COMPONENTS).max(1)
        active = active[time[active] < latest[own[active]]]
        until = np.minimum(until * 1.5, latest)
    return out.reshape(texts, COMPONENTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + parts[:, :, i])
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, a digest of the multiset and the band keys of each text."""
    for batch in batches:
        offsets, data = utf8(batch.column("text"))
        for i, j in pieces(offsets):
            n = j - i
            row, hashes, weight = weighted(*shingles(words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]), SHINGLE_WORDS))
            keys = band_keys(signatures(row, hashes, weight, n))
            full = np.bincount(row, minlength=n) > 0
            digest = np.zeros((2, n), np.uint64)
            for k, salt in enumerate((0x51ED27, 0xA24BAED4)):
                np.add.at(digest[k], row, mix(mix(hashes + np.uint64(salt)) * np.uint64(2) + weight.astype(np.uint64)))
            ends = np.concatenate([[0], np.cumsum(full * BANDS)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(i, n), "one": digest[0].view(np.int64), "two": digest[1].view(np.int64),
                "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[full].ravel().view(np.int64))),
            })


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The multiset of each text as sorted 32-bit numbers, one for each copy of a shingle."""
    for batch in batches:
        offsets, data = utf8(batch.column("text"))
        for i, j in pieces(offsets):
            hashes, at = shingles(words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]), SHINGLE_WORDS)
            row, hashes, weight = weighted(hashes, at)
            copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            each = (mix(np.repeat(hashes, weight) + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            bags = [np.sort(each[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(i, j - i), "bag": pa.array(bags, pa.binary())})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose multisets overlap enough."""
    for batch in batches:
        left, right = batch.column("left_bag"), batch.column("right_bag")
        keep = []
        for a, b in zip(left, right):
            one, other = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            small, large = sorted((len(one), len(other)))
            common = len(np.intersect1d(one, other)) if small >= SIMILARITY * large else 0
            keep.append(common >= SIMILARITY * (small + large - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def connections(classes: np.ndarray, asks: np.ndarray, at: np.ndarray, bags: np.ndarray) -> list[tuple[int, int]]:
    """Links between classes of a block: each member that asks is compared with all that are not yet of its class."""
    classes, sizes, links = classes.copy(), np.diff(at), []
    codes = np.unique(bags, return_inverse=True)[1]
    marked, sums = np.zeros(len(bags), bool), np.zeros(len(bags) + 1, np.int64)
    for i in np.flatnonzero(asks):
        if (classes == classes[i]).all():
            break
        own = codes[at[i] : at[i + 1]]
        marked[own] = True
        np.cumsum(marked[codes], out=sums[1:])
        marked[own] = False
        common = sums[at[1:]] - sums[at[:-1]]
        near = (common >= SIMILARITY * (sizes + sizes[i] - common)) & (classes != classes[i])
        for other in np.unique(classes[near]):
            links.append((classes[i], other))
            classes[classes == other] = classes[i]
    return links


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes, from rows whose blocks stand together."""

    def linked(rows: pa.RecordBatch) -> pa.RecordBatch:
        bags = [np.frombuffer(bag.as_buffer(), np.uint32) for bag in rows.column("bag")]
        at = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])]).astype(np.int64)
        found = connections(rows.column("class").to_numpy(), np.asarray(rows.column("asks")), at, np.concatenate(bags))
        return pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        block = rows.column("block").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
        for i, j in zip(starts[:-1], starts[1:]):
            yield linked(rows.slice(i, j - i))
        held = rows.slice(starts[-1])
    if held is not None:
        yield linked(held)


def blocked(buckets: DataFrame, nodes: DataFrame, bags: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, in blocks where each two of different classes meet.

    Members outside a bucket's largest class ask, all members answer. Both
    sides are cut into parts of ``BLOCK_BYTES``, and each part of one meets
    each part of the other, so no task holds a whole bucket.
    """
    placed = buckets.join(nodes.join(bags.select("id", F.octet_length("bag").cast("long").alias("bytes")), "id"), "id")
    open_ = (
        placed.groupBy("band", "class").agg(F.sum("bytes").alias("bytes"))
        .groupBy("band").agg(F.max(F.struct("bytes", "class")).alias("top"), F.sum("bytes").alias("all"), F.count("*").alias("classes"))
        .where("classes > 1")
        .select(
            "band", F.col("top.class").alias("top"),
            F.ceil((F.col("all") - F.col("top.bytes")) / BLOCK_BYTES + 1e-9).alias("asking"),
            F.ceil(F.col("all") / BLOCK_BYTES + 1e-9).alias("answering"),
        )
    )
    answers = F.expr("transform(sequence(1, asking), i -> struct(i, 1 + pmod(xxhash64(id), answering) as j))")
    questions = F.expr("transform(sequence(1, answering), j -> struct(1 + pmod(xxhash64(id), asking) as i, j))")
    asks = F.col("class") != F.col("top")
    return (
        placed.join(open_, "band")
        .select("id", "class", asks.alias("asks"), "band", F.explode(F.when(asks, F.array_union(answers, questions)).otherwise(answers)).alias("part"))
        .select("id", "class", "asks", F.xxhash64("band", "part.i", "part.j").alias("block"))
        .join(bags, "id").repartition("block").sortWithinPartitions("block").select("block", "class", "asks", "bag")
    )


def roots(parents: DataFrame) -> DataFrame:
    """``parents`` (a, parent) with the last ancestor of each class instead of its parent.

    Every step doubles the distance covered, so a chain of n classes takes
    about log2(n) of them.
    """
    while True:
        above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("next"))
        parents = parents.join(above, "parent").select("a", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")).checkpoint()
        if parents.where("moved").isEmpty():
            return parents.select("a", "parent")


def contracted(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (id, class) after joining classes along ``links`` (a, b), and the links still open.

    Every linked class points to the smallest number among its neighbours and
    its own, and joins the class at the end of that trail. Two calls merge each
    linked class with at least one other, so the number of calls needed grows
    with the logarithm of the longest chain at most.
    """
    both = links.union(links.select("b", "a"))
    parents = roots(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")).checkpoint())
    nodes = (
        nodes.join(parents, nodes["class"] == parents["a"], "left")
        .select("id", F.coalesce("parent", "class").alias("class")).checkpoint()
    )
    left, right = parents.select("a", F.col("parent").alias("x")), parents.select(F.col("a").alias("b"), F.col("parent").alias("y"))
    links = links.join(left, "a").join(right, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    return nodes, links.checkpoint()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its integer id, and ``class_id``, the smallest id of its group.

    Two documents are near duplicates if their multisets of five-word shingles
    overlap to 0.8 or more (weighted Jaccard); groups join whatever such pairs
    connect. Texts of fewer than five words are alike only if their words are
    the same, and texts without words are copies of each other, a null text
    among them. Rows with the same id count as one document; rows without an
    id count as one with the greatest possible id.

    Copies are first folded into one. Then every band bucket compares its
    members with the one of smallest id, which joins most of a group at once.
    In buckets that still hold several classes, every two members of different
    classes are compared, in blocks of bounded size.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    signed = rows.mapInArrow(_sign, "id long, one long, two long, bands array<long>").checkpoint()
    owners = signed.groupBy("one", "two").agg(F.min("id").alias("owner"))
    banded = (
        signed.join(owners, ["one", "two"]).where("id = owner").select("id", F.explode("bands").alias("band"))
    ).distinct()
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    buckets = banded.join(shared.select("band"), "band").select("band", "id").checkpoint()
    nodes = buckets.select("id").distinct().withColumn("class", F.col("id")).checkpoint()
    bags = (
        rows.join(nodes.select("id"), "id", "left_semi").mapInArrow(_bags, "id long, bag binary")
        .groupBy("id").agg(F.min("bag").alias("bag")).checkpoint()
    )
    pairs = buckets.join(shared.select("band", F.col("low").alias("a")), "band").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    left, right = bags.select(F.col("id").alias("a"), F.col("bag").alias("left_bag")), bags.select(F.col("id").alias("b"), F.col("bag").alias("right_bag"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "left_bag", "right_bag").mapInArrow(_similar, "a long, b long")
    nodes, links = contracted(nodes, found.checkpoint())
    more = blocked(buckets, nodes, bags).mapInArrow(_connected, "a long, b long")
    links = links.union(more).distinct().checkpoint()
    while not links.isEmpty():
        nodes, links = contracted(nodes, links)
    classes = (
        owners.join(nodes, owners["owner"] == nodes["id"], "left")
        .select("one", "two", F.coalesce("class", "owner").alias("class_id"))
    )
    return signed.join(classes, ["one", "two"]).select(F.nullif("id", F.lit(NO_ID)).alias(key), "class_id")
