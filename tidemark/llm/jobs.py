"""Ready-made corpus jobs over a folder of Parquet tables: whole tables in, one row per document out."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align, count_links
from tidemark.llm.arrays import utf8
from tidemark.llm.decontaminate import find_benchmark_passages
from tidemark.llm.domain_scores import cross_entropy_difference
from tidemark.llm.fingerprints import as_bytes, resemblance, sketches
from tidemark.llm.infilling import fill_in_middle, restored
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import with_next
from tidemark.llm.quality import score, train
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.secret_scan import KINDS, find_secrets
from tidemark.llm.token_codec import decode, encode
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.vector_search import nearest
from tidemark.sources.tables import read_table

CONTEXT_TOKENS = 1024


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the ids, by checksum, kept out of all training so that results can be judged on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its second half replaced.

    The last half of the characters gives way to as many from the start of the
    next document in descending order of the id. ``near_edited`` and
    ``near_next`` are the likeness of the document's fingerprint to those of
    the edited text and of the next document.
    """

    def compare(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
        own, after = texts.to_pylist(), following.to_pylist()
        edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(own, after)]
        marks, edited_marks, next_marks = (
            sketches(data, offsets) for offsets, data in map(utf8, (texts, pa.array(edited, pa.string()), following))
        )
        return pa.RecordBatch.from_pydict({
            "doc_id": ids,
            "n_chars": pa.array([len(t) for t in own], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [as_bytes(m).hex() for m in marks],
            "edited_fingerprint": [as_bytes(m).hex() for m in edited_marks],
            "near_edited": pa.array([resemblance(a, b) for a, b in zip(marks, edited_marks)], pa.float64()),
            "near_next": pa.array([resemblance(a, b) for a, b in zip(marks, next_marks)], pa.float64()),
        })

    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return with_next(
        docs, compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that stand anywhere else too."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how much of them, and of which items."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that a document of smaller id has."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document takes, and whether that is more than a context of 1024."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized, vocabulary_path("byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to, as digests."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    tokens = encode(read_table(spark, folder, "documents", ["doc_id", "text"]), ranks)
    return decode(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labels outside the held-out third."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to documents labelled good than to the whole corpus."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    good = labels.where("quality = 1").where(~held_out())
    return cross_entropy_difference(read_table(spark, folder, "documents", ["doc_id", "text"]), good)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, as kind:start:end in characters."""
    found = find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))
    kinds = [name for name, *_ in KINDS]

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each document, and how usual their links are in the corpus."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    aligned = align(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for learning to fill in its middle, and the text that it restores to, as digests."""
    made = fill_in_middle(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
