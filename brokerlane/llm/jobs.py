"""The text operators applied to the tables of a folder, one function of (spark, root) per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlane.llm import contamination, exact_copies, language_model, main_text, near_copies, packing, personal_data, piece_counts, quality, repeated_lines, sharding, spelling, whitening
from brokerlane.llm.common import doc_bucket, read


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.8 on five-word shingles, with the component of each."""
    return near_copies.near_copies(read(spark, root, "documents"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one to keep among equal texts."""
    return exact_copies.copy_groups(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces per document, to plan token budgets without tokenising."""
    return piece_counts.count_pieces(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """24 shards of equal row counts along a Hilbert curve through source, language and size."""
    placed = sharding.shard(read(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled ones is held out of the fit."""
    return quality.score_quality(read(spark, root, "documents"), read(spark, root, "labels"), doc_bucket(F.col("doc_id"), 4) == 2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in documents, with replaced words tolerated."""
    return contamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is to a model of the others; a tenth of the documents is held out of it."""
    return language_model.score_texts(read(spark, root, "documents"), doc_bucket(F.col("doc_id"), 10) == 0)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.find_personal_data(read(spark, root, "documents"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because other documents hold them too, and the digest of what is left."""
    return repeated_lines.line_report(read(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings along their four main directions, each with unit variance."""
    return whitening.whiten(read(spark, root, "embeddings"))
