"""Fitted feature operators: learn statistics on one frame, apply to any frame.

Every ``fit`` runs one aggregate over all its columns and brings back only the
statistics (a few numbers per column, or a list of levels); ``transform`` is
a single projection of built-in expressions.  Statistics learned on training
rows are applied to train and test alike, so both get the same columns.

Exact medians count values near the middle only, so no task holds all distinct
values of a column.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.codes import lookup
from tabforge.operators.quantiles import column_medians
from tabforge.operators.quantiles import exact_quantiles as exact_quantiles_by


def _first_row(df: DataFrame):
    return df.first()


@dataclass
class MedianImputer:
    """Fills nulls with the exact (interpolated) median learned at fit time."""

    cols: Sequence[str]
    medians: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "MedianImputer":
        self.medians = column_medians(df, self.cols)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                               for c, v in self.medians.items() if v is not None})


@dataclass
class ModeImputer:
    """Fills nulls with the most frequent value; ties go to the smallest."""

    cols: Sequence[str]
    modes: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "ModeImputer":
        for c in self.cols:
            self.modes[c] = most_frequent(df, c)[0]
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.modes.items() if v is not None})


def most_frequent(df: DataFrame, col: str) -> tuple:
    """(value, count) of the most frequent non-null value; ties to the smallest.
    A count per value (partial aggregate), then a top-1 over the counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(1).collect()
    return (top[0][col], top[0]["n"]) if top else (None, 0)


@dataclass
class GroupMedianImputer:
    """Fills ``col`` with the median of its group learned on the fit frame; a
    group unseen at fit time stays null.  The per-group medians are a small
    aggregate joined back on the group key (Spark broadcasts it when its
    measured size is small)."""

    col: str
    by: str
    out_col: str | None = None
    table: DataFrame | None = None

    def fit(self, df: DataFrame) -> "GroupMedianImputer":
        self.table = exact_quantiles_by(df, self.col, [0.5], [self.by]).select(self.by, F.col("q")[0].alias("_group_median"))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.out_col or self.col
        joined = df.join(self.table, self.by, "left")
        return joined.withColumn(out, F.coalesce(F.col(self.col), F.col("_group_median"))).drop("_group_median")


@dataclass
class LabelEncoder:
    """Sorted distinct non-null values of each column to codes ``0..k-1``;
    unseen values and null give null."""

    cols: Sequence[str]
    levels: dict = field(default_factory=dict)
    max_levels: int = 10_000

    def fit(self, df: DataFrame) -> "LabelEncoder":
        """Distinct counts are checked first, so a high-cardinality column is
        refused before its values are gathered."""
        counts = _first_row(df.agg(*[F.approx_count_distinct(c).alias(c) for c in self.cols]))
        for c in self.cols:
            if counts[c] > self.max_levels:
                raise ValueError(f"{c} has about {counts[c]} levels, more than {self.max_levels}")
        row = _first_row(df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in self.cols]))
        self.levels = {c: list(row[c]) for c in self.cols}
        return self

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": lookup(c, {v: i for i, v in enumerate(lv)}).cast("int")
                               for c, lv in self.levels.items()})


def safe_name(value) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", str(value))


@dataclass
class Dummies:
    """0/1 indicator columns ``<col>_<level>``; the first level of each column
    is dropped when ``drop_first``.  Levels are declared, or fitted (sorted;
    numbers as numbers) with a cap on how many a column may have.  Null and
    unknown values give all zeros."""

    cols: Sequence[str]
    levels: dict = field(default_factory=dict)
    drop_first: bool = True
    max_levels: int = 200

    def fit(self, df: DataFrame) -> "Dummies":
        todo = [c for c in self.cols if c not in self.levels]
        if todo:
            counts = _first_row(df.agg(*[F.approx_count_distinct(c).alias(c) for c in todo]))
            for c in todo:
                if counts[c] > 2 * self.max_levels:
                    raise ValueError(f"{c} has about {counts[c]} levels, more than {self.max_levels}")
            row = _first_row(df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in todo]))
            for c in todo:
                lv = list(row[c])
                if len(lv) > self.max_levels:
                    raise ValueError(f"{c} has {len(lv)} levels, more than {self.max_levels}")
                self.levels[c] = lv
        return self

    def indicators(self) -> dict[str, tuple]:
        """Column and level of each output column.  Levels whose names would be alike get a number."""
        out, taken = {}, {}
        for c in self.cols:
            for v in (self.levels[c][1:] if self.drop_first else self.levels[c]):
                name = f"{c}_{safe_name(v)}"
                n = taken[name.lower()] = taken.get(name.lower(), 0) + 1
                out[name if n == 1 else f"{name}__{n}"] = (c, v)
        return out

    def output_columns(self) -> list[str]:
        return list(self.indicators())

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for name, (c, v) in self.indicators().items()})


@dataclass
class Standardizer:
    """``(x - mean) / population std`` learned at fit time; a zero std divides
    by 1; null stays null."""

    cols: Sequence[str]
    stats: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "Standardizer":
        aggs = []
        for c in self.cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = _first_row(df.agg(*aggs))
        self.stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in self.cols}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (m, s) in self.stats.items():
            div = 1.0 if (s is None or s == 0) else s
            out[c] = ((F.col(c).cast("double") - F.lit(m)) / F.lit(div)) if m is not None \
                else F.lit(None).cast("double")
        return df.withColumns(out)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list:
    """Exact quantiles, linear interpolation at position ``p * (n - 1)``."""
    row = _first_row(exact_quantiles_by(df, col, probs))
    return list(row["q"]) if row else [None] * len(probs)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles (rank error about ``1 / accuracy``) as an
    aggregate column; values are taken from the data."""
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def l2_normalize(cols: Sequence[str]) -> dict[str, Column]:
    """Each component over the row's Euclidean norm; any null nulls the row;
    an all-zero row stays zero."""
    norm = F.sqrt(sum((F.col(c).cast("double") ** 2 for c in cols), F.lit(0.0)))
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return {c: F.when(~any_null, F.when(norm == 0, F.col(c).cast("double"))
                      .otherwise(F.col(c).cast("double") / norm)) for c in cols}


def moment_matrix(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Count, sums and cross-product sums of ``cols`` (rows with all of them
    known), optionally per group: one aggregate, d*(d+1)/2 + d + 1 numbers per
    group brought back."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}"))
    grouped = df.groupBy(by) if by else df.groupBy()
    out = {}
    for row in grouped.agg(*aggs).collect():
        n = row["n"]
        s = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
        p = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                p[i, j] = p[j, i] = row[f"p{i}_{j}"] or 0.0
        out[row[by] if by else None] = (n, s, p)
    return out


def linear_projection(cols: Sequence[str], center: np.ndarray, weights: np.ndarray) -> Column:
    """``(x - center) . weights`` as a column expression."""
    expr = F.lit(0.0)
    for c, m, w in zip(cols, center, weights):
        expr = expr + (F.col(c).cast("double") - F.lit(float(m))) * F.lit(float(w))
    return expr


def recode(c: str, mapping: Mapping) -> Column:
    """Simultaneous replacement (so 1 and 3 can be swapped); unmapped values
    pass through."""
    return F.coalesce(lookup(c, mapping), F.col(c))
