"""Language identification: held-out accuracy and odd rows."""

import pytest

from tabforge.llm import language


def test_held_out_accuracy(spark, sf001):
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = language.document_languages(spark, sf001).join(lang, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_backoff_reaches_shorter_ngrams():
    import numpy as np
    model = language.LanguageModel(["a", "b"], {"kabel": np.array([9.0, 0]), "zurno": np.array([0, 9.0])})
    scores = model.word_scores(["kabel", "xxurnox", "xzx", "ψ", "kabel"])
    assert scores.argmax(1)[:3].tolist() == [0, 1, 1]  # a known word, 4-grams, a single letter
    assert not scores[3].any() and (scores[4] == scores[0]).all()


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog and the house " * 3, "en", "x"), (2, None, "en", None), (3, "", None, None),
            (4, "12 ## 34", "en", None), (5, "der hund und das haus und der ball " * 3, "de", None),
            (6, "the dog " * 20000, None, None), (6, "the dog " * 20000, None, None), (None, "das haus", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit(docs)
    got = [(r.doc_id, r.lang_pred) for r in language.identify(docs, model).collect()]
    assert sorted(got, key=str) == sorted([(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de"), (6, "en"),
                                           (6, "en"), (None, "de")], key=str)
    none = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_a_rare_language_is_learned(spark):
    """Four texts in many thousands are Danish."""
    from pyspark.sql import functions as F
    rare = F.col("id") % 10_000 == 7
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(rare, "da").otherwise("en").alias("lang"),
                                      F.when(rare, "og det er en dag som alle kan se her").otherwise("the cat and the dog and the house").alias("text"))
    model = language.fit(docs)
    assert model.languages == ["da", "en"]
    found = language.identify(spark.createDataFrame([("alle kan se det her",), ("the house and the cat",)], "text string"), model)
    assert [r.lang_pred for r in found.collect()] == ["da", "en"]
