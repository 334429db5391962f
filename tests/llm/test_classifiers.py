"""Accuracy of the language and toxicity models on texts they did not learn from."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from saleslake.llm import language, toxicity
from saleslake.llm.training import held_out

ODD_TEXTS = [None, "", " \n", "123 !?", "a", "É", "中文", "word " * 40_000]


def tables(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "lang", "text")
    found = language.document_languages(spark, tables("sf0.01")).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 200
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.95


def test_language_of_odd_texts(spark):
    rows = [(i, t, random.Random(i).choice(["en", "fr"]), "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [(20 + i, "the house and the river" if i % 2 else "la maison et le fleuve", "en" if i % 2 else "fr", "x") for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, score string")
    found = docs.select("doc_id", language.identify(docs["text"], language.train(docs.where("doc_id >= 20"))).alias("f")).collect()
    assert len(found) == len(docs.collect())
    for r in found:
        assert 0 <= r.f.score <= 1
        assert (r.f.lang == "und") == (r.doc_id < 4), r
        if r.doc_id >= 20:
            assert r.f.lang == ("en" if r.doc_id % 2 else "fr") and not r.f.rejected
    unseen = [r for r in found if r.doc_id == 6]
    assert unseen[0].f.rejected


def test_language_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert docs.select(language.identify(docs["text"], model)).collect() == []
    text = spark.createDataFrame([("abc",)], "text string")
    assert text.select(language.identify(text["text"], model).alias("f")).first().f.lang == "und"


def test_toxicity_on_held_out_texts(spark):
    """Invented texts; a few made-up insults mark the toxic ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeiourst") for _ in range(rng.randrange(2, 7)))
    insults = ["blorgface", "zwackhead", "kwimpel"]
    rows = []
    for i in range(3000):
        text = [word() for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(1, 4) if i % 5 == 0 else 0):
            text.insert(rng.randrange(len(text)), rng.choice(insults) + rng.choice(["", "s", "!"]))
        rows.append((i, " ".join(text), int(i % 5 == 0), 0.5))
    rows += [(5000 + i, t, 0, None) for i, t in enumerate(ODD_TEXTS)] + [(6000, "x", None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.train(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"))
    assert model.num_rows < 2000
    scored = docs.withColumn("p", toxicity.toxicity_score(docs["text"], model)).where(held_out(F.col("doc_id")) | F.expr("doc_id >= 5000")).collect()
    assert all(0 <= r.p <= 1 for r in scored)
    assert sum((r.p >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in scored) / len(scored) > 0.99
    kept = toxicity.drop_toxic(docs, docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("toxic = 0 or toxic is null").collect()} == {r[0] for r in rows if r[2] != 1}


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, docs, labels).count() == 1
    assert toxicity.drop_toxic(docs.limit(0), docs, labels).count() == 0
