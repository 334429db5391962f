"""The whole pipeline over a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_apply_their_decisions(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, tables).columns == docs.columns, name
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*docs.columns, "ids"]
    rows = found.collect()
    assert 0 < len({r.doc_id for r in rows}) < docs.count()
    assert all(r.text == "" or r.ids for r in rows)
