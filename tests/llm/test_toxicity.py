"""Toxicity network: gradients, held-out accuracy and odd rows."""

import numpy as np

from tabforge.llm import toxicity


def test_gradients_match_finite_differences():
    net = toxicity.ToxicityNet()
    net.parameters = {k: v.astype(np.float64) for k, v in net.parameters.items()}
    rows = np.array([[0] * 4, *map(toxicity.features, ["one", "two", "three"])])
    windows = np.array([[1, 2, 3] + [0] * 29, [3, 1] + [0] * 30, [2] * 32])
    label = np.array([1.0, 0, 1])
    found, _ = net.gradients(rows, windows, label)
    for name, at in {"input": (0, 2, 3), "recur": (1, 3, 12), "attend": (4, 0), "out": (9, 0), "embed": (rows[1, 0], 2),
                     "gate_bias": (1, 20), "out_bias": (0,)}.items():
        loss = []
        for shift in (1e-2, -1e-2):
            net.parameters[name][at] += shift
            loss.append(net.gradients(rows, windows, label)[1])
            net.parameters[name][at] -= shift
        assert abs((loss[0] - loss[1]) / 2e-2 - found[name][at]) < 2e-4, name


def test_windows_overlap_and_cover():
    for size in (0, 1, 32, 33, 56, 57, 500):
        starts = toxicity.windows_of(size)
        assert {i for s in starts for i in range(s, s + 32)} >= set(range(size))
        assert all(a < b < a + 32 for a, b in zip(starts, starts[1:]))


def test_held_out_accuracy(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [[r.predicted for r in rows if r.toxic == x] for x in (1, 0)]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up insults for the test.
    texts = ["fine day " * 9 + "you blargh", "fine day " * 12, "what a blargh you are", "the sun is out"] * 200
    odd = [None, "", "12 !!", "fine day " * 60000 + "blargh " + "fine day " * 20, "fine day " * 60000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts + odd)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(800)] + [(801, None)], "doc_id long, toxic int")
    net = toxicity.fit(docs, labels)
    got = {r.doc_id: r.predicted for r in toxicity.rate(docs, net).collect()}
    assert [got[i] for i in range(4)] == [1, 0, 1, 0]
    assert [got[i] for i in range(803, 805)] == [1, 0] and len(got) == 805
    assert toxicity.fit(docs, labels.limit(0)) is None
    assert {r.score for r in toxicity.rate(docs, None).collect()} == {0.0}


def test_only_long_toxic_texts(spark):
    """Made-up insults in texts that are all long: passages of them are learned from."""
    texts = [("you blargh " if i % 2 else "fine day ") * 900 for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    net = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
    got = toxicity.rate(spark.createDataFrame([("you blargh",), ("fine day",)], "text string"), net).collect()
    assert [r.predicted for r in got] == [1, 0]


def test_only_the_sample_leaves_the_scan(spark, capsys):
    """The texts are joined with the chosen keys where they are read; no shuffle holds a text."""
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('fine day ', id) AS text")
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 50 = 0) AS toxic")
    found = toxicity.examples(docs, labels.hint("merge"), sample_docs=500)
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]
    rows = found.collect()
    assert 400 < len(rows) < 650 and sum(r.label for r in rows) > 10
    assert all(r.text == f"fine day {r.key}" for r in rows)
