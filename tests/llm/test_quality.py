"""Quality rules against a plain count of the same things, and their verdicts."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from tabforge.llm import quality

PROSE = ("the cat sat on the mat and the dog ran to the house of the old man with a hat in the rain "
         "while all the birds sang in the trees by the river and it was good to be there at noon ") 


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    hit = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(hit), failed)


def test_counts_and_verdicts(spark):
    junk = " ".join(f"w{i}###" for i in range(300))
    texts = [None, "", "a", " \n ", PROSE, PROSE * 3, "é|ü <b>\n x\n\n x\nx y" * 9, "a " * 5000, junk, "same line\n" * 40,
             PROSE + " ".join(f"n{i}" for i in range(60)) + " " + " ".join(PROSE.split()[:9]), "x" * 200_000, PROSE]
    rows = [(i, t, "en" if t == PROSE else None, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").repartition(2)
    got = {r.doc_id: r for r in quality.judge(docs, quality.learn_references(docs)).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(t), t
    assert got[4].kept and not got[8].kept and not got[8].base_failed and not got[0].kept
    nothing = quality.judge(docs, quality.learn_references(docs.limit(0))).where("doc_id = 8").first()
    assert nothing.kept  # without a reference only the plain rules count
    assert quality.judge(docs.limit(0), {}).count() == 0


def test_a_rare_language_has_its_own_words(spark):
    """One text in many thousands names another language; the word rule holds for all."""
    rare = "og det er en dag som alle kan se her "
    n = 40_000
    docs = spark.range(n).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 7, rare * 5).otherwise(PROSE).alias("text"),
        F.when(F.col("id") == 7, "da").otherwise("en").alias("lang"))
    references = quality.learn_references(docs)
    assert set(references["da"].words) == set(rare.encode().split())
    assert references["en"].common.sum() == (n - 1) * len(PROSE.split())
    # Made-up words in the shape of prose.
    strange = " ".join(w[::-1] + "q" for w in PROSE.split()) + ". "
    odd = spark.createDataFrame([(1, " ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i, w in enumerate((strange * 3).split())))],
                                "doc_id long, text string")
    row = quality.judge(odd, references).first()
    assert not row.base_failed and row.class_distance < 0.3 and not row.kept
    empty = quality.LanguageReference([], references["en"].classes, np.array([9.0]))
    assert not quality.judge(odd, references | {"xx": empty}).first().kept


def test_distance():
    p = np.array([[1.0, 0], [1, 1], [0, 1], [0, 0]])
    got = quality.jensen_shannon(p, np.array([2.0, 0]))
    h = lambda *x: -sum(a * math.log2(a) for a in x if a)
    half = math.sqrt(h(0.75, 0.25) - (h(1) + h(0.5, 0.5)) / 2)
    assert np.allclose(got, [0, half, 1, 1])


def test_clean_documents_stay(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = [[r.kept for r in rows if r.quality == q] for q in (1, 0)]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.4 * len(bad)
