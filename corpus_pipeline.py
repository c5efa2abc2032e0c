"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes the documents that the stage before it kept, as written to Parquet, and
returns documents with the same columns; the last one returns their word pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.llm import decontaminate, labelled, lines, minhash, pieces, quality
from geospot.llm.queries import piece_vocabulary, table
from geospot.llm.store import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = table(spark, sf_dir, "labels").where(~labelled.held_out(F.col("doc_id")))
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    found = lines.lines_to_drop(docs).select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
    rest = docs.join(found, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_text", lines.remaining(F.col("text"), F.col("_dropped"))["text"])
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return rest.select(*(new.get(name, F.col(name)).alias(name) for name in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    dropped = minhash.near_duplicates(docs, percent=80, size=5).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.benchmark_matches(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The word pieces of each document."""
    return pieces.encode_documents(docs, piece_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
