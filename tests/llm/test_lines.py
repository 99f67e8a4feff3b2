"""Repeated lines against a plain count over all documents."""

from __future__ import annotations

import hashlib
import os

import pytest

from brokerlane.llm import repeated_lines
from tests.llm.rows import documents, texts

WHITE = " \t\n\v\f\r"


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows: list[tuple[int | None, str | None]]) -> dict[tuple, list[str]]:
    """The lines that stay, by id and text."""
    holders: dict[str, set] = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(lower(line.strip(WHITE)), set()).add(-1 if i is None else i)
    kept = {}
    for i, t in rows:
        own = [(line, lower(line.strip(WHITE))) for line in (t or "").split("\n")]
        kept[i, t] = [line for line, key in own if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == (-1 if i is None else i)]
    return kept


def report(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    kept = expected(rows)
    return sorted((str(i), (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(kept[i, t]), hashlib.sha256("\n".join(kept[i, t]).encode()).hexdigest()) for i, t in rows)


NOTICE = "All rights reserved by the authors"
ROWS = [
    *texts(),
    f"first\n{NOTICE}\nlast",
    f"{NOTICE.upper()} \n\n{NOTICE}\nÉcole à côté de la forêt",
    f"\t{NOTICE}\r\nÉcole à côté de la forêt",
    f"{NOTICE}\n{NOTICE}\nÉcole à côté de la forêt\nécole à côté de la forêt",
    "in two documents only, though long",
    "in two documents only, though long\nin two documents only, though long",
    "nineteen characters\n" + "é" * 19,
    "nineteen characters\n" + "é" * 19,
    "nineteen characters\n" + "é" * 19,
    "\n" * 3000 + NOTICE,
    f"{NOTICE}\n" * 3000,
]


@pytest.mark.parametrize("partitions", [1, 9])
def test_line_report(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = repeated_lines.line_report(documents(spark, ROWS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == report(list(enumerate(ROWS)))


def test_a_line_that_fills_many_tasks(spark):
    rows = [f"{NOTICE}\nown line {i}, which no other has" for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = repeated_lines.line_report(documents(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.doc_id for r in got if not r.n_dropped} == {2999} and len(got) == 3000


def test_repeated_and_missing_ids(spark):
    rows = [(5, f"{NOTICE}\na"), (5, f"b\n{NOTICE}"), (5, f"b\n{NOTICE}"), (4, NOTICE), (None, NOTICE), (None, None)]
    got = repeated_lines.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == report(rows)


def test_texts_without_repeated_lines(spark):
    docs = documents(spark, ROWS).withColumnRenamed("node", "keep")
    cut = repeated_lines.drop_repeated_lines(docs)
    assert cut.schema.names == docs.schema.names
    kept = expected(list(enumerate(ROWS)))
    before = {r.doc_id: r for r in docs.collect()}
    for row in cut.collect():
        text = before[row.doc_id].text
        assert row.text == (None if text is None else "\n".join(kept[row.doc_id, text]))
        assert row.asDict() | {"text": text} == before[row.doc_id].asDict()


def test_given_table(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text")
    got = repeated_lines.line_report(docs).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == report([tuple(r) for r in docs.collect()])


def test_empty_table(spark):
    none = documents(spark, ["x"]).where("false")
    assert repeated_lines.line_report(none).count() == repeated_lines.drop_repeated_lines(none).count() == 0
