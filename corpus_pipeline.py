"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), the documents that its predecessor
kept, and returns a DataFrame. All but the last return the columns of
``documents``. ``run`` writes each stage's result as Parquet below the shared
folder that spark.checkpoint.dir names and reads it again for the next one, so
a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_benchmark_passages
from tidemark.llm.jobs import held_out, vocabulary_path
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality import score, train
from tidemark.llm.token_codec import encode
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``__row``; ``doc_id`` may be null or repeated.

    They are written once, so that a row keeps its number however often the result is read.
    """
    path = run_folder(spark, "rows")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from those with a label."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out())
    return score(docs, train(docs, labels), into="__score").where("__score >= 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the lines that one of smaller id has; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that of smallest id, or without an id if none has one."""
    rows = numbered(spark, docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")).alias("first")
    kept = rows.select("__row", "doc_id").join(near_duplicates(rows, "__row"), "__row").groupBy("class_id").agg(first)
    return rows.join(kept.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    rows = numbered(spark, docs)
    found = find_benchmark_passages(rows.select("__row", "text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.where("n_hit > 0").select("__row"), "__row", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document instead of its text."""
    return encode(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, out = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
