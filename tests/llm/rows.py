"""Small document tables with odd rows for the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row long, node string"


def texts(seed: int = 1, n: int = 40) -> list[str | None]:
    """Made-up texts: copies, near copies, one very long, empty, blank and null ones, and words beyond ASCII."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma,", "DELTA", "épée", "Ñandú", "the", "of", "x", "straße", "12", " mid ", "end."]
    fresh = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(n)]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    near = fresh[0] + " " + " ".join(f"w{i}" for i in range(200))
    return [*fresh, near, near.replace("w50", "other"), near.upper(), *fresh[:5], fresh[3].upper(), long, long + " more", "", " \n\t", None, None, "one two", "ONE two", "one  two\n", "İ ſ Σ", "a\x00b"]


def documents(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """``values`` as a table whose further columns clash with names that the operators use; metadata is partly null."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, len(t or ""), 0.5, 7, "x") for i, t in enumerate(values)], SCHEMA).repartition(3)
