"""The text operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.llm import (
    credentials,
    decontaminate,
    exact,
    labelled,
    lines,
    manifest,
    minhash,
    pieces,
    quality,
    repeats,
    search,
    sharding,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The 32,000 word pieces in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages of 35 words that occur again."""
    return repeats.drop_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontaminate.flag_contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as word pieces, decoded again to prove that nothing is lost."""
    return pieces.encode_documents(table(spark, data_dir, "documents"), piece_vocabulary())


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores with the decision at a threshold, and whether the id's label was held out."""
    return scores.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is of good quality; a third of the ids is held out from the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels.where(~labelled.held_out(F.col("doc_id"))))
    return _judged(documents.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is toxic; a third of the ids is held out from the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~labelled.held_out(F.col("doc_id"))))
    return _judged(toxicity.score_toxicity(documents, model), 0.7)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of those whose texts differ in white space at most."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every text."""
    found = credentials.find_secrets(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["strong"])), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of every text, and where to cut it for a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), piece_vocabulary(), 4096)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the lines that many documents share."""
    return lines.drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash over all documents, with a proof for each of them."""
    return manifest.manifest(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards, and where they would be with a ninth."""
    tree = sharding.balanced(8)
    return sharding.shard_documents(table(spark, data_dir, "documents"), tree, sharding.extended(tree, 8)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
