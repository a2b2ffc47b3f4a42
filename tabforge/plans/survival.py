"""Survival models: boosted trees, boosting by reweighting, and a small
network, with cross-validation and a grid search; and the boosted model as a
job on files, which stores what it has learned.

Features are always fitted on the rows a model learns from (the training
passengers, or the fitting folds) and applied to the rows it scores.  The trees
of all folds grow in one fit; the network fits of all folds and settings share
one pass over the data per epoch.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.text import contains_flag, flag
from tabforge.operators import boosting
from tabforge.operators import features as fx
from tabforge.operators import models as mdl
from tabforge.operators.loads import path_exists, write_csv
from tabforge.operators.neural import MultiNetTrainer, NetSpec
from tabforge.operators.quantiles import exact_quantiles
from tabforge.operators.relational import distinct_rows
from tabforge.plans import passengers as ps
from tabforge.session import cut_lineage
from tabforge.sources.files import read_csv
from tabforge.sources.tables import PASSENGERS

SCALED = ["Age", "Fare", "SibSp"]
TITLES = ["Mr", "Mrs", "Miss", "Master", "Dr", "Rare", "Royal"]


def tree_features(df: DataFrame, fit: DataFrame, impute_fare: bool = True) -> tuple[DataFrame, list[str]]:
    """Engineered inputs of the boosted model: sex code, class-median age,
    median fare, name flags, family presence, and dummies of class, title
    group, age range and port, then scaling.  Every statistic comes from
    ``fit``."""
    def base(x: DataFrame) -> DataFrame:
        return x.withColumns({
            "Is_Married_Fem": contains_flag("Name", "Mrs"), "Is_kid": contains_flag("Name", "Master"),
            "Has_Family": flag((F.col("SibSp") + F.col("Parch")) > 0),
            "title_group": ps.title_group(ps.title()),
        })
    x, t = base(df), base(fit)
    age = fx.GroupMedianImputer("Age", "Pclass").fit(t)
    x, t = age.transform(x), age.transform(t)
    if impute_fare:
        fare = fx.MedianImputer(["Fare"]).fit(t)
        x, t = fare.transform(x), fare.transform(t)
    port = fx.ModeImputer(["Embarked"]).fit(t)
    x, t = port.transform(x), port.transform(t)
    sex = fx.LabelEncoder(["Sex"]).fit(t)
    x, t = sex.transform(x, suffix="_code"), sex.transform(t, suffix="_code")
    x, t = x.withColumn("age_range", ps.age_range()), t.withColumn("age_range", ps.age_range())
    dm = fx.Dummies(["Pclass", "title_group", "age_range", "Embarked"],
                    levels={"Pclass": [1, 2, 3], "age_range": ps.AGE_LABELS, "Embarked": ["C", "Q", "S"]}).fit(t)
    x, t = dm.transform(x), dm.transform(t)
    std = fx.Standardizer(SCALED).fit(t)
    x = std.transform(x)
    cols = ["Sex_code", "Age", "Fare", "SibSp", "Is_Married_Fem", "Is_kid", "Has_Family", *dm.output_columns()]
    return x, cols


def tree_table(spark: SparkSession, base_dir: str) -> DataFrame:
    df = ps.passengers(spark, base_dir)
    x, cols = tree_features(df, ps.labelled_train(df))
    return x.select("PassengerId", "sample", "Survived", *cols)


# The boosted model: 100 trees at rate 0.1, depth 5, 30% of the features per tree, splits worth at least 0.4.
BOOSTED = boosting.Boosting(rounds=100, step=0.1, depth=5, loss="logistic", columns=0.3, penalty=1.0, least_gain=0.4)
REWEIGHTED = boosting.Boosting(rounds=50, depth=1, loss="reweighted", least_weight=0.0)


def learn_fills(rows: DataFrame) -> DataFrame:
    """What fills missing values, one row per ``model``: the median age of each class, the median fare and the commonest port."""
    ages = (exact_quantiles(rows, "Age", [0.5], ["model", "Pclass"]).groupBy("model")
            .agg(F.map_from_entries(F.collect_list(F.struct("Pclass", F.col("q")[0].alias("age")))).alias("ages")))  # three classes
    ports = (rows.where("Embarked is not null").groupBy("model", "Embarked").agg((-F.count("*")).alias("n"))
             .groupBy("model").agg(F.min(F.struct("n", "Embarked"))["Embarked"].alias("port")))
    fares = exact_quantiles(rows, "Fare", [0.5], ["model"]).select("model", F.col("q")[0].alias("fare"))
    return (rows.select("model").distinct().join(fares, "model", "left").join(ages, "model", "left").join(ports, "model", "left")
            .select("model", "ages", "fare", "port"))


def tree_inputs(rows: DataFrame, fills: DataFrame, fill_fare: bool = True) -> DataFrame:
    """Add ``features``, the inputs of the boosted models, with the fills of each row's ``model``.

    Scaling is left out, as trees only use the order of values.  A category that
    training did not have sets none of its indicators.
    """
    fills = F.broadcast(fills.withColumnRenamed("fare", "fare_fill"))  # one row per model
    made = rows.join(fills, "model").withColumns({
        "_age": F.coalesce("Age", F.try_element_at("ages", F.col("Pclass"))),
        "_fare": F.coalesce("Fare", "fare_fill") if fill_fare else F.col("Fare"), "_port": F.coalesce("Embarked", "port"),
        "_title": ps.title_group(ps.title())})
    levels = [("Pclass", [1, 2, 3]), ("_title", TITLES), ("_port", ["C", "Q", "S"])]
    stage = ps.age_range("_age")
    inputs = [flag(F.col("Sex") == "female"), F.col("_age"), F.col("_fare"), F.col("SibSp"), contains_flag("Name", "Mrs"),
              contains_flag("Name", "Master"), flag((F.col("SibSp") + F.col("Parch")) > 0),
              *[flag(F.col(c) == v) for c, values in levels for v in values], *[flag(stage == v) for v in ps.AGE_LABELS]]
    return made.withColumn("features", F.array(*[c.cast("double") for c in inputs]))


def outcomes(rows: DataFrame, learns: Column, scored_by: Column, settings: boosting.Boosting = BOOSTED, fill_fare: bool = True) -> DataFrame:
    """Rows that ``scored_by`` gives a model, with its ``probability`` of survival.

    Models are numbered from 0; ``learns`` is an array of those that learn from a row.
    """
    rows = cut_lineage(rows.withColumns({"learns": learns, "model": scored_by.cast("int")}))
    fits = rows.withColumn("model", F.explode("learns"))
    fills = cut_lineage(learn_fills(fits))
    trees = fit_trees(fits, fills, settings, fill_fare)
    scored = tree_inputs(rows.where("model is not null"), fills, fill_fare)
    return scored.select(*rows.columns, trees.predict("features", F.col("model"))[0].alias("probability"))


def fit_trees(fits: DataFrame, fills: DataFrame, settings: boosting.Boosting, fill_fare: bool = True) -> boosting.BoostedTrees:
    made = tree_inputs(fits, fills, fill_fare)
    return boosting.fit(made.select("model", F.xxhash64("PassengerId").alias("key"), F.col("Survived").alias("label"), "features"), settings)


def _predicted(spark: SparkSession, base_dir: str, settings: boosting.Boosting) -> DataFrame:
    learns = F.when(ps.is_train() & F.col("Survived").isin(0, 1), F.array(F.lit(0)))
    found = outcomes(ps.passengers(spark, base_dir), learns, F.when(F.col("sample") == "test", 0), settings)
    return found.select("PassengerId", (F.col("probability") > 0.5).cast("int").alias("Survived"))


def survival_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    return _predicted(spark, base_dir, BOOSTED)


def survival_adaboost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosting by reweighting rows over 50 one-split trees."""
    return _predicted(spark, base_dir, REWEIGHTED)


def _right() -> Column:
    return F.avg(((F.col("probability") > 0.5).cast("int") == F.col("Survived")).cast("double")).alias("accuracy")


def survival_holdout_accuracy(spark: SparkSession, base_dir: str, seed: int = 42, settings: boosting.Boosting = BOOSTED) -> DataFrame:
    """One row: the boosted model's accuracy on a seeded 20% of labelled
    training passengers (features and model fitted on the rest), beside the
    majority-class share of the fitting rows."""
    rows = ps.labelled_train(ps.passengers(spark, base_dir))
    held = ps.holdout_part("PassengerId", seed, 0.2) == "holdout"
    found = outcomes(rows, F.when(~held, F.array(F.lit(0))), F.when(held, 0), settings)
    fit_rows = rows.where(~held).agg(F.count(F.lit(1)).alias("n_fit"), F.avg("Survived").alias("share"))
    return fit_rows.join(found.agg(F.count(F.lit(1)).alias("n_holdout"), _right())).select(  # one row each
        "n_fit", "n_holdout", "accuracy", F.greatest("share", 1 - F.col("share")).alias("majority_share"))


def survival_boosted_cv(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Per fold: accuracy of the boosted trees fitted on the other folds.  All folds are fitted at once."""
    rows = ps.assign_folds(ps.labelled_train(ps.passengers(spark, base_dir)), "PassengerId", k, seed)
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))
    found = outcomes(rows, others, F.col("fold"), replace(BOOSTED, seed=seed), fill_fare=False)
    return found.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"), _right())


# The model as a job on files -------------------------------------------------

def save_model(fills: DataFrame, trees: boosting.BoostedTrees, path: str) -> None:
    """Write the fills and the trees of one model together, as a table of one row."""
    (fills.select(F.lit(json.dumps(asdict(trees.settings))).alias("settings"), F.struct("*").alias("fills"), F.lit(bytearray(trees.to_bytes())).alias("trees"))
     .coalesce(1).write.parquet(path))


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, boosting.BoostedTrees]:
    stored = spark.read.parquet(path)
    row = stored.select("settings", "trees").first()
    return stored.select("fills.*"), boosting.BoostedTrees.from_bytes(boosting.Boosting(**json.loads(row.settings)), bytes(row.trees))


def read_passengers(spark: SparkSession, path: str) -> DataFrame:
    """One row per passenger of a headed CSV file (or folder of them) with quoted names; ``NA`` and nothing are missing."""
    schema = T.StructType([f for f in PASSENGERS.fields if f.name != "sample"])
    return distinct_rows(read_csv(spark, path, schema), ["PassengerId"])


def train_file(spark: SparkSession, train_path: str, model_path: str, settings: boosting.Boosting = BOOSTED) -> None:
    """Fit the boosted model on a file of passengers and store it."""
    rows = read_passengers(spark, train_path).where(F.col("Survived").isin(0, 1)).withColumn("model", F.lit(0))
    fills = cut_lineage(learn_fills(rows))
    save_model(fills, fit_trees(rows, fills, settings), model_path)


def score_file(spark: SparkSession, test_path: str, model_path: str) -> DataFrame:
    """Every passenger of a file with the stored model's probability of survival.  Nothing is fitted."""
    fills, trees = load_model(spark, model_path)
    rows = tree_inputs(read_passengers(spark, test_path).drop("Survived").withColumn("model", F.lit(0)), fills)
    return rows.select("PassengerId", "Pclass", trees.predict("features")[0].alias("probability")).withColumn(
        "Survived", (F.col("probability") > 0.5).cast("int"))


def survival_job(spark: SparkSession, train_path: str, test_paths: Mapping[str, str], model_path: str, out_dir: str) -> None:
    """Score test files, by name, into headed CSV folders ``<out_dir>/<name>`` of PassengerId and
    Survived.  The model is trained only if ``model_path`` doesn't exist yet."""
    if not path_exists(spark, model_path):
        train_file(spark, train_path, model_path)
    for name, path in test_paths.items():
        write_csv(score_file(spark, path, model_path), f"{out_dir}/{name}", ["PassengerId", "Survived"])


def _folds(spark, base_dir, k, seed):
    df = ps.passengers(spark, base_dir)
    train = ps.labelled_train(df)
    return ps.assign_folds(train, "PassengerId", k, seed).cache()


NET13 = ps.NET_FEATURES + ["SibSp", "Parch"]


def _fold_copies(data: DataFrame, k: int, cols: list[str]) -> DataFrame:
    """One copy of the labelled rows per fold, each with network inputs fitted
    (medians, mode, scaling) on that fold's fitting rows."""
    copies = None
    for f in range(k):
        fit_rows = data.where(F.col("fold") != f)
        x = ps.net_features(data, fit_rows)
        std = fx.Standardizer(cols).fit(x.where(F.col("fold") != f))
        x = mdl.as_array(std.transform(x), cols).select(
            F.lit(f).alias("copy"), "fold", F.col("Survived").alias("label"), "features")
        copies = x if copies is None else copies.unionByName(x)
    return copies


def _evaluate(trainer: MultiNetTrainer, copies: DataFrame, model_of) -> dict:
    """Held-out accuracy per model: the rows of fold f in copy f, scored by
    every model fitted without fold f, in one scoring pass."""
    held = copies.where(F.col("copy") == F.col("fold"))
    return trainer.accuracy_by_model(held, {m: F.col("fold") == f for m, (f, _) in model_of.items()})


def survival_net_cv(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    data = _folds(spark, base_dir, k, seed)
    copies = _fold_copies(data, k, ps.NET_FEATURES).cache()
    spec = NetSpec(layers=(len(ps.NET_FEATURES), 6, 6, 1), output="sigmoid", optimizer="adam",
                   epochs=10, batch_size=5, learning_rate=0.01)
    models = {f: (spec, (F.col("copy") == f) & (F.col("fold") != f)) for f in range(k)}
    trainer = MultiNetTrainer(models).fit(copies)
    res = _evaluate(trainer, copies, {f: (f, None) for f in range(k)})
    copies.unpersist()
    data.unpersist()
    return spark.createDataFrame([(f, res[f][0], res[f][1]) for f in range(k)],
                                 "fold int, n_rows bigint, accuracy double")


# Grid of the network search: optimisers, epoch counts and batch sizes.
GRID = [(o, e, b) for o in ("rmsprop", "adam") for e in (5, 10) for b in (5, 10, 100)]


def survival_net_grid_search(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Every setting on the same folds, all fits sharing each epoch's pass;
    the best setting is refitted on all training rows."""
    data = _folds(spark, base_dir, k, seed)
    copies = _fold_copies(data, k, NET13).cache()
    models, owner = {}, {}
    for s, (opt, epochs, batch) in enumerate(GRID):
        spec = NetSpec(layers=(len(NET13), 6, 6, 1), output="sigmoid", optimizer=opt, epochs=epochs,
                       batch_size=batch, learning_rate=0.01, seed=s + 1)
        for f in range(k):
            m = s * k + f
            models[m] = (spec, (F.col("copy") == f) & (F.col("fold") != f))
            owner[m] = (f, s)
    trainer = MultiNetTrainer(models).fit(copies)
    res = _evaluate(trainer, copies, owner)
    means = [sum(res[s * k + f][1] for f in range(k)) / k for s in range(len(GRID))]
    best = max(range(len(GRID)), key=lambda s: (means[s], -s))
    opt, epochs, batch = GRID[best]
    full = ps.net_features(data, data)
    full = mdl.as_array(fx.Standardizer(NET13).fit(full).transform(full), NET13) \
        .select(F.col("Survived").alias("label"), "features")
    refit = NetSpec(layers=(len(NET13), 6, 6, 1), output="sigmoid", optimizer=opt, epochs=epochs,
                    batch_size=batch, learning_rate=0.01, seed=best + 1)
    MultiNetTrainer({0: (refit, F.lit(True))}).fit(full)
    copies.unpersist()
    data.unpersist()
    rows = [(o, e, b, means[s], s == best) for s, (o, e, b) in enumerate(GRID)]
    return spark.createDataFrame(rows, "optimizer string, epochs int, batch_size int, mean_accuracy double, best boolean")
