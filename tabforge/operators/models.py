"""Model helpers: vectors and arrays of features, forests by MLlib, and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to one vector column (nulls are kept as NaN-free by the
    callers' imputation; ``handleInvalid='keep'`` keeps any stray null)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def as_array(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to an array<double> column (for the network trainer)."""
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]))


def random_forest(label: str = "label", trees: int = 100, impurity: str = "entropy", seed: int = 1):
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees,
                                  impurity=impurity, seed=seed, maxDepth=10)


def sized_for_fit(df: DataFrame, rows_per_partition: int = 200_000, least: int = 20_000) -> DataFrame:
    """Cache the fit input in as many partitions as its size needs.

    Iterative fitters run several jobs per iteration; on small inputs the
    per-task cost dominates.  Each free core gets a partition if that leaves it
    ``least`` rows, and each partition stays near ``rows_per_partition`` rows.
    One count sizes it."""
    cached = df.cache()
    n = cached.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, -(-n // least)), min(cores * 4, -(-n // rows_per_partition)))
    out = cached.repartition(parts).cache()
    out.count()
    cached.unpersist()
    return out


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = pred.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def rmse(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = pred.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def majority_share(df: DataFrame, label: str) -> float:
    counts = [r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts) if counts else 0.0
