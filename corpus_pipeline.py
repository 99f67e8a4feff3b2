"""From raw documents to packed training sequences: each stage reads what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerlane.llm import contamination, exact_copies, near_copies, packing, quality
from brokerlane.llm.common import read, stored
from brokerlane.llm.jobs import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    return quality.keep_good(docs, read(spark, root, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per text."""
    return exact_copies.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per group of near copies."""
    return near_copies.drop_near_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, root, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_copies", distinct_documents),
    ("near_copies", dissimilar_documents),
    ("benchmark", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
