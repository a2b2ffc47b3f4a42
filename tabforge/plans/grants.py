"""Grant risk levels from the weighted monitoring questionnaire.

Each answer scores ``Yes`` 1, ``No`` -0.1 and anything else 0, and is
multiplied by its question's priority weight (Low 0, Medium 1, High 2,
Very High 3; any other or missing priority 1).  Models learn from awarded
grants that carry a risk level and score every other grant.

The priorities table has one row per question, so its weights become
literals in one projection; the answers never leave the cluster.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.codes import argmax, lookup
from tabforge.functions.text import apply_cleaners, blank_to_null
from tabforge.operators import boosting
from tabforge.operators import models as mdl
from tabforge.operators import profile
from tabforge.operators.loads import path_exists, write_csv
from tabforge.operators.neural import MultiNetTrainer, NetSpec
from tabforge.operators.relational import distinct_rows, unpivot_non_null
from tabforge.plans.passengers import holdout_part
from tabforge.session import cut_lineage
from tabforge.sources.files import read_csv, read_workbooks
from tabforge.sources.tables import QUESTIONS, SCHEMAS, read_table

# Risk and priority levels, lowest first; their codes are their positions.
LEVELS = ["Low", "Medium", "High", "Very High"]
LEVEL_CODES = {name: i for i, name in enumerate(LEVELS)}
# Answer scores; every other answer (not available, not applicable, blank) scores 0.
ANSWER_SCORES = {"Yes": 1.0, "No": -0.1}
DEFAULT_WEIGHT = 1.0
AWARDED = "AWARDED"
RISK_TREES = boosting.Boosting(rounds=100, step=0.1, depth=3, loss="softmax", classes=len(LEVELS), penalty=1.0)


def answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per grant (rows equal in GrntId are copies)."""
    return distinct_rows(read_table(spark, base_dir, "grant_answers"), ["GrntId"])


def question_weights(priorities: DataFrame, questions=QUESTIONS) -> dict[str, float]:
    """Weight per question from the priorities table; only the rows of the
    given questions reach the driver."""
    rows = priorities.where(F.col("FIELDS").isin(list(questions))).select("FIELDS", "PRIORITY").collect()
    found = {r["FIELDS"]: float(LEVEL_CODES[r["PRIORITY"]]) if r["PRIORITY"] in LEVEL_CODES else DEFAULT_WEIGHT
             for r in rows}
    return {q: found.get(q, DEFAULT_WEIGHT) for q in questions}


def weighted_features(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Scored, weighted answers, the label code, and the train/score part."""
    cols = {q: (F.coalesce(lookup(q, ANSWER_SCORES), F.lit(0.0)) * F.lit(w)).alias(q) for q, w in weights.items()}
    label = lookup("RiskLevel", LEVEL_CODES).cast("int")
    part = F.when(F.col("StatusCd").eqNullSafe(F.lit(AWARDED)), F.lit("train")).otherwise(F.lit("score"))
    return df.select("GrntId", "RiskLevel", *cols.values(), label.alias("label"), part.alias("part"))


def feature_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    weights = question_weights(read_table(spark, base_dir, "priorities"))
    return weighted_features(answers(spark, base_dir), weights), list(weights)


def _train(x: DataFrame) -> DataFrame:
    return x.where((F.col("part") == "train") & F.col("label").isNotNull())


def _scored(x: DataFrame) -> DataFrame:
    return x.where(F.col("part") == "score")


def _level_name(code) -> F.Column:
    return lookup(code, dict(enumerate(LEVELS)))


def fit_net(x: DataFrame, qs: list[str], output: str, seed: int = 1) -> MultiNetTrainer:
    """The risk network, fitted on the labelled awarded grants of ``x`` (weighted answers as ``features``)."""
    train = _train(x)
    width = (train.agg(F.max("label")).first()[0] or 0) + 1 if output == "softmax" else 1
    spec = NetSpec(layers=(len(qs), 128, 64, width), output=output, dropout=0.2, optimizer="adam",
                   epochs=100, batch_size=32, learning_rate=0.001, seed=seed)
    rows = train.select("GrntId", "features", "label")
    # A trial fit without a seeded fifth of the training grants finds the number
    # of epochs with the lowest loss on them; the final fit learns from all.
    held = holdout_part("GrntId", seed, 0.2) == "holdout"
    losses = MultiNetTrainer({0: (spec, ~held, held)}).fit(rows).history[0]
    if losses:
        spec = replace(spec, epochs=max(1, losses.index(min(losses))))
    return MultiNetTrainer({0: (spec, F.lit(True))}).fit(rows)


def _net(spark, base_dir, output: str):
    x, qs = feature_frame(spark, base_dir)
    x = mdl.as_array(x, qs)
    return x, fit_net(x, qs, output)


def with_levels(pred: DataFrame) -> DataFrame:
    """Each scored grant's most probable level."""
    code = argmax("output")
    return pred.select("GrntId", code.alias("predicted_code"), _level_name(code).alias("predicted_level"))


def net_quality() -> list[F.Column]:
    """Accuracy and cross-entropy, to aggregate over predictions with ``label``."""
    p_true = F.greatest(F.element_at("output", F.col("label") + 1), F.lit(1e-15))
    return [F.count(F.lit(1)).alias("n_eval"), F.avg((argmax("output") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(-F.log(p_true)).alias("log_loss")]


# The risk levels as a job on files -------------------------------------------

ANSWER_COLUMNS = ["GrntId", "StatusCd", "RiskLevel", *QUESTIONS]
#: Where the questionnaire's workbooks hold them.
WORKBOOK_COLUMNS = "G,L,AH,AM:DR"


def read_answers(spark: SparkSession, folder: str, sheet: str | int = 0, columns: str = WORKBOOK_COLUMNS) -> DataFrame:
    """The answers in all workbooks of a folder, as text.  Blank cells are missing; blank and repeated rows are left out."""
    rows = read_workbooks(spark, folder, sheet, ANSWER_COLUMNS, columns).select(*ANSWER_COLUMNS)
    # Blank rows go before the cells are cleaned: a filter on 87 cleaned columns takes Spark's optimizer minutes.
    filled = rows.where(F.concat_ws("", *ANSWER_COLUMNS).rlike(r"\S"))
    return distinct_rows(apply_cleaners(filled, dict.fromkeys(ANSWER_COLUMNS, blank_to_null)))


def save_net(spark: SparkSession, trainer: MultiNetTrainer, weights: dict[str, float], path: str) -> None:
    """Write the network and the question weights it was fitted with, as a table of one row."""
    row = (json.dumps(asdict(trainer.models[0][0])), json.dumps(weights), trainer.weights[0].tolist())
    spark.createDataFrame([row], "spec string, questions string, weights array<double>").coalesce(1).write.parquet(path)


def load_net(spark: SparkSession, path: str) -> tuple[MultiNetTrainer, dict[str, float]]:
    row = spark.read.parquet(path).first()
    spec = json.loads(row.spec)
    spec = NetSpec(**spec | {"layers": tuple(spec["layers"])})
    return MultiNetTrainer({0: (spec, F.lit(True))}, {0: np.array(row.weights)}), json.loads(row.questions)


def risk_job(spark: SparkSession, workbooks: str, priorities: str, model_path: str, out_path: str, log_path: str) -> None:
    """Give every grant of a folder of workbooks that isn't awarded yet a risk level, in a headed CSV folder.

    The network is fitted on the awarded grants only if ``model_path`` doesn't exist yet; ``priorities`` is a
    headed CSV file of FIELDS and PRIORITY.  Accuracy and log loss on grants whose level is known are added to
    the table at ``log_path``.
    """
    found = cut_lineage(read_answers(spark, workbooks))
    if not path_exists(spark, model_path):
        weights = question_weights(read_csv(spark, priorities, SCHEMAS["priorities"], null_tokens=()))
        save_net(spark, fit_net(mdl.as_array(weighted_features(found, weights), list(weights)), list(weights), "softmax"), weights, model_path)
    trainer, weights = load_net(spark, model_path)
    x = _scored(mdl.as_array(weighted_features(found, weights), list(weights)))
    write_csv(with_levels(trainer.predict(x, 0, ["GrntId"])), out_path)
    known = trainer.predict(x.where("label is not null"), 0, ["label"])
    known.agg(F.current_timestamp().alias("scored_at"), *net_quality()).write.mode("append").parquet(log_path)


# Queries ---------------------------------------------------------------------

def grant_answers_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpivot_non_null(answers(spark, base_dir), ["GrntId"], QUESTIONS, "question", "answer")


def grant_train_score_split(spark: SparkSession, base_dir: str) -> DataFrame:
    df = answers(spark, base_dir)
    return df.select("GrntId",
                     F.when(F.col("StatusCd").eqNullSafe(F.lit(AWARDED)), F.lit("train")).otherwise(F.lit("score"))
                     .alias("part"),
                     F.coalesce(F.col("RiskLevel").isin(LEVELS), F.lit(False)).alias("has_label"))


def risk_level_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    x, trainer = _net(spark, base_dir, "softmax")
    return with_levels(trainer.predict(_scored(x), 0, ["GrntId"]))


def risk_net_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy and cross-entropy of the network on labelled scored grants."""
    x, trainer = _net(spark, base_dir, "softmax")
    n_train = _train(x).count()
    evald = _scored(x).where(F.col("label").isNotNull())
    pred = trainer.predict(evald, 0, ["label"])
    return pred.agg(F.lit(n_train).cast("bigint").alias("n_train"), *net_quality())


def risk_net_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    x, trainer = _net(spark, base_dir, "linear")
    pred = trainer.predict(_scored(x), 0, ["GrntId"])
    return pred.select("GrntId", F.col("output")[0].alias("predicted"))


def _tree_inputs(spark, base_dir):
    x, qs = feature_frame(spark, base_dir)
    x = mdl.assemble(x, qs).withColumn("label", F.col("label").cast("double"))
    return x, qs


def risk_boosted_multiclass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax boosting: 100 rounds of one tree per risk level."""
    x, qs = feature_frame(spark, base_dir)
    x = mdl.as_array(x, qs)
    trees = boosting.fit(_train(x).select(F.lit(0).alias("model"), F.xxhash64("GrntId").alias("key"), "label", "features"), RISK_TREES)
    code = argmax("p")
    return _scored(x).select("GrntId", trees.predict("features").alias("p")).select(
        "GrntId", code.alias("predicted_code"), _level_name(code).alias("predicted_level"))


def _forest(spark, base_dir):
    x, qs = _tree_inputs(spark, base_dir)
    fit_set = mdl.sized_for_fit(_train(x).select("features", "label"))
    model = mdl.random_forest(trees=100, impurity="entropy").fit(fit_set)
    fit_set.unpersist()
    return x, qs, model


def risk_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    x, _, model = _forest(spark, base_dir)
    pred = model.transform(_scored(x))
    code = F.col("prediction").cast("int")
    return pred.select("GrntId", code.alias("predicted_code"), _level_name(code).alias("predicted_level"))


def risk_feature_importance(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top-k report of the forest's importances (one row per feature)."""
    _, qs, model = _forest(spark, base_dir)
    imp = model.featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(qs, [float(v) for v in imp])), "feature string, importance double")
    return profile.top_k(table, F.col("importance"), k, ties=[F.asc("feature")]).select("rank", "feature", "importance")


def risk_probabilities(pred: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))


# Reference SQL (DuckDB) ------------------------------------------------------

GRANT_ANSWERS_LONG_SQL = """
WITH g AS (SELECT DISTINCT * FROM grant_answers)
SELECT GrntId, question, answer
FROM (UNPIVOT (SELECT GrntId, """ + ", ".join(QUESTIONS) + """ FROM g)
      ON """ + ", ".join(QUESTIONS) + """ INTO NAME question VALUE answer)
"""

GRANT_TRAIN_SCORE_SPLIT_SQL = """
SELECT DISTINCT GrntId,
       CASE WHEN StatusCd IS NOT DISTINCT FROM 'AWARDED' THEN 'train' ELSE 'score' END AS part,
       coalesce(RiskLevel IN ('Low', 'Medium', 'High', 'Very High'), false) AS has_label
FROM grant_answers
"""
