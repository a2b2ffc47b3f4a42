"""Profiling operators: overview, missing values, correlations, top-k.

Each profile is one aggregate over all columns, reshaped into one row per
column with ``inline`` (the long form has one row per column, a bounded
table), so a wide table costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overview(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark SQL type, non-null
    count and the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                      F.col("_rows").cast("bigint").alias("rows")) for i, f in enumerate(fields)]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def is_missing(df: DataFrame, c: str, tokens: Sequence[str] = ()) -> Column:
    """Null, or (text columns) one of the missing-value tokens."""
    if tokens and isinstance(df.schema[c].dataType, T.StringType):
        return F.col(c).isNull() | F.col(c).isin(list(tokens))
    return F.col(c).isNull()


def missing_counts(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """(_rows, column, total) for every column, from one aggregate."""
    aggs = [F.count_if(is_missing(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    items = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("bigint").alias("total"))
             for i, c in enumerate(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("_rows"), *aggs).select("_rows", F.inline(F.array(*items)))


def missing_profile(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Per column: missing count, fraction and rank (emptiest first, ties by name)."""
    counts = missing_counts(df, tokens)
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total"), F.asc("column"))).cast("int"))
    return ranked.select("column", "total", (F.col("total") / F.col("_rows")).alias("percent"), "rank")


def null_totals(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Sum and maximum of the per-column missing counts (one row)."""
    return missing_counts(df, tokens).agg(F.sum("total").alias("sum_missing"), F.max("total").alias("max_missing"))


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows,
    in long form, from one aggregate.  Null when fewer than two rows or a
    constant column (``try_divide`` never raises)."""
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            n = F.count_if(both)
            corr = F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("bigint").alias("n"),
                                 F.when((n >= 2) & (F.stddev_pop(xa) > 0) & (F.stddev_pop(xb) > 0),
                                        F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr")))
    return df.agg(F.array(*aggs).alias("pairs")).select(F.inline("pairs"))


def top_k(df: DataFrame, score: Column, k: int, ties: Sequence[Column] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest score, ranked 1..k, ties broken by ``ties``.
    A top-k report over a small table (profiles, importances, pairs)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(score.desc(), *ties)).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
