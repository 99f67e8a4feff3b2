"""The corpus pipeline over given tables with planted copies and benchmark passages."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, sf_small, tmp_path):
    tables = {n: spark.read.parquet(f"{sf_small}/{n}.parquet") for n in ("documents", "labels", "benchmark")}
    docs = tables["documents"]
    good = docs.join(tables["labels"].where("quality = 1"), "doc_id", "left_semi")
    item = tables["benchmark"].where("size(split(text, ' ')) >= 20").orderBy("item_id").first().text
    plain = corpus_pipeline.run(spark, sf_small).select("doc_id").distinct()
    # The longest good text that the pipeline keeps, under new ids: as it is, with one word more, and with a benchmark item.
    model = good.join(plain, "doc_id", "left_semi").orderBy(F.length("text").desc(), "doc_id").first()
    planted = {900_001: model.text.encode().upper().decode(), 900_002: model.text + " more", 900_003: model.text + " " + item}
    more = spark.createDataFrame([tuple({**model.asDict(), "doc_id": i, "text": t}[c] for c in docs.columns) for i, t in planted.items()], docs.schema)
    for name, table in {**tables, "documents": docs.unionByName(more)}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    before = {r.doc_id for r in plain.collect()}
    # Of equal texts the largest id stays, of similar ones the least: one of the group is left.
    assert len(kept & {model.doc_id, *planted}) == 1 and kept - set(planted) | {model.doc_id} == before
    filled: dict[int, int] = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 4096
