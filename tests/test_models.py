"""Models beat simple baselines on held-out rows; the network trainer's
gradients and data-parallel averaging are checked on made-up data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators.neural import MultiNetTrainer, NetSpec, gradient, init_weights, local_epochs, mean_loss
from tabforge.plans import grants as gr
from tabforge.plans import passengers as ps
from tabforge.plans import survival as sv


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    for out, k in (("softmax", 3), ("sigmoid", 1), ("linear", 1)):
        spec = NetSpec(layers=(5, 4, 3, k), output=out)
        w = init_weights(spec)
        x = rng.normal(size=(7, 5))
        y = rng.integers(0, 3 if out == "softmax" else 2, size=7).astype(float)
        g = gradient(w, spec, x, y, None)
        num = np.array([(mean_loss(w + e, spec, x, y) - mean_loss(w - e, spec, x, y)) / 2e-6
                        for e in np.eye(len(w)) * 1e-6])
        assert np.abs(g - num).max() < 1e-6


def test_trainer_learns_separable_data(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    y = (x[:, 0] + x[:, 1] > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, r)), float(t), i % 5) for i, (r, t) in enumerate(zip(x, y))],
                               "features array<double>, label double, fold int")
    spec = NetSpec(layers=(4, 6, 6, 1), output="sigmoid", epochs=20, batch_size=10, learning_rate=0.01)
    models = {f: (spec, F.col("fold") != f) for f in range(5)}
    tr = MultiNetTrainer(models).fit(df, rows_per_partition=200)
    for f in range(5):
        pred = tr.predict(df.where(F.col("fold") == f), f, ["label"])
        acc = pred.agg(F.avg(((F.col("output")[0] > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.9


def majority_share(rows, label):
    counts = [r["count"] for r in rows.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_survival_models_beat_majority(spark, sf001):
    boosted = sv.survival_holdout_accuracy(spark, sf001).first()
    lab = ps.labelled_train(ps.passengers(spark, sf001))
    assert boosted.n_fit + boosted.n_holdout == lab.count()
    assert boosted.accuracy >= majority_share(lab, "Survived") + 0.10
    stumps = sv.survival_holdout_accuracy(spark, sf001, settings=sv.REWEIGHTED).first()
    assert stumps.accuracy >= majority_share(lab, "Survived") + 0.05


def test_survival_folds(spark, sf001):
    lab = ps.labelled_train(ps.passengers(spark, sf001))
    folds = sv.survival_boosted_cv(spark, sf001).collect()
    sizes = [r.n_rows for r in folds]
    assert sorted(r.fold for r in folds) == list(range(10)) and sum(sizes) == lab.count() and max(sizes) - min(sizes) <= 1
    assert np.mean([r.accuracy for r in folds]) >= majority_share(lab, "Survived") + 0.10


@pytest.mark.parametrize("query", [sv.survival_prediction, sv.survival_adaboost])
def test_survival_predictions(spark, sf001, query):
    rows = query(spark, sf001).collect()
    tests = ps.passengers(spark, sf001).where("sample = 'test'").select("PassengerId").collect()
    assert sorted(r.PassengerId for r in rows) == sorted(r.PassengerId for r in tests)
    assert {r.Survived for r in rows} == {0, 1}


def test_boosted_risk_levels(spark, sf001):
    rows = gr.risk_boosted_multiclass(spark, sf001)
    x, _ = gr.feature_frame(spark, sf001)
    known = x.where("part = 'score' and label is not null").join(rows, "GrntId").collect()
    share = majority_share(x.where("part = 'train' and label is not null"), "label")
    assert rows.count() == x.where("part = 'score'").count()
    assert np.mean([r.label == r.predicted_code for r in known]) >= share + 0.10


def test_levels_with_like_names_keep_their_columns(spark):
    from tabforge.operators.features import Dummies
    rows = spark.createDataFrame([("B C",), ("B-C",), ("b c",), ("A",), (None,)], "x string")
    got = Dummies(["x"], drop_first=False).fit(rows).transform(rows).drop("x").collect()
    assert [sum(r) for r in got] == [1, 1, 1, 1, 0] and len({tuple(r) for r in got}) == 5


@pytest.mark.parametrize("settings", [("adam", "sigmoid", 1), ("rmsprop", "softmax", 3), ("sgd", "linear", 1)])
def test_networks_that_learn_together_learn_as_alone(settings):
    optimizer, output, width = settings
    rng = np.random.default_rng(3)
    spec = NetSpec(layers=(4, 5, width), output=output, optimizer=optimizer, batch_size=7, learning_rate=0.01)
    x, y = rng.normal(size=(90, 4)), rng.integers(0, max(2, width), 90).astype(float)
    rows = [np.arange(n) for n in (90, 61, 5)]
    states = [np.concatenate([w, np.zeros(2 * len(w))]) for w in (init_weights(replace(spec, seed=s)) for s in range(3))]
    together = local_epochs(states, spec, x, y, rows, [1, 2, 3], epoch=1)
    alone = [local_epochs([s], spec, x, y, [own], [seed], epoch=1)[0] for s, own, seed in zip(states, rows, [1, 2, 3])]
    assert np.allclose(together, alone, rtol=0, atol=1e-12) and not np.allclose(together, states)
    assert np.allclose(together[:2], local_epochs(states[:2], spec, x, y, rows[:2], [1, 2], epoch=1), rtol=0, atol=1e-12)  # these share full batches
