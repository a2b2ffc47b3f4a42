"""The corpus pipeline: every stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from tabforge.llm import decontaminate, near_copies, secrets


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf001).cache()
        assert kept.columns == columns and 0 < kept.count() <= before.count(), name
    assert near_copies.group_copies(kept).where("not kept").count() == 0
    assert decontaminate.contamination(kept, items).count() == 0
    assert secrets.find(kept).where(F.exists("secrets", lambda s: s["kind"] != "entropy")).count() == 0
    final = corpus_pipeline.run(spark, sf001)
    assert final.count() == kept.count() and final.where("not round_trip").count() == 0


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "12", "en", "s", 2), (4, "the house of the old man", "en", "s", 1),
            (5, "the house of the old man", None, None, 1), (6, "benchmark words here", "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "words here"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [4]
