"""Relational operators: de-duplication, splits, ordered ids, latest rows,
tiered resolution and unpivots.

Each is a composition of DataFrame operators so Catalyst keeps partial
aggregation, pruning and pushdown.  None collects rows to the driver; the few
that collect, collect a bounded number of statistics (bucket boundaries).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows.

    When the table promises that rows equal in ``key`` are copies, passing the
    key shuffles on it alone rather than on every column.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def split_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where the predicate is true, and all others (null included)."""
    holds = F.coalesce(predicate, F.lit(False))
    return df.where(holds), df.where(~holds)


def sequential_ids(df: DataFrame, order_col: str, start: Column | int, out_col: str,
                   buckets: int = 64, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Dense ids ``start + 1 .. start + n`` in ``order_col`` order, ties broken
    by ``tie_cols`` (equal keys always fall in the same range).

    A window ordered over the whole table would run in one task.  Instead the
    key range is cut at approximate quantiles into ``buckets`` ranges, rows are
    numbered inside their range (one task per range), and each range is offset
    by the row count of the ranges before it.  Only the bucket boundaries and
    per-bucket counts (``buckets`` numbers) reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    key = F.col(order_col)
    bucket = F.lit(0)
    for i, edge in enumerate(cuts, start=1):
        bucket = F.when(key > F.lit(edge), F.lit(i)).otherwise(bucket)
    with_bucket = df.withColumn("_bucket", bucket.cast("int"))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # ``offsets`` has at most ``buckets`` rows: the join is a broadcast of a bounded table.
    numbered = with_bucket.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *tie_cols)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn"))
                        .cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                   count_col: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key, optionally with the number
    of other rows of that key.  ``max_by`` over a struct is a hash aggregate
    with a partial (map-side) step, so a hot key is pre-aggregated before the
    shuffle instead of landing whole in one task."""
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    aggs = [F.max_by(packed, order).alias("_row")]
    if count_col:
        aggs.append((F.count(F.lit(1)) - 1).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_row.*", *([count_col] if count_col else []))


def unpivot_non_null(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                     name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one row per id and non-null cell of ``cols``."""
    return (df.unpivot(list(ids), list(cols), name_col, value_col)
            .where(F.col(value_col).isNotNull()))


def exclude_keys(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Rows whose key is not in the (short, literal) list of values."""
    if not values:
        return df
    return df.where(~F.coalesce(F.col(key).isin(list(values)), F.lit(False)))


def stack(train: DataFrame, test: DataFrame, tag_col: str = "sample") -> DataFrame:
    """Union by name with a source tag; columns missing on one side are null."""
    return (train.withColumn(tag_col, F.lit("train"))
            .unionByName(test.withColumn(tag_col, F.lit("test")), allowMissingColumns=True))


def join_fill(a: DataFrame, b: DataFrame, keys: Sequence[str], value=0) -> DataFrame:
    """Inner join on several keys, then nulls in the result become ``value``."""
    return a.join(b, list(keys), "inner").fillna(value)


def select_at(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns by position."""
    return df.select(*[df.columns[i] for i in positions])


def split_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(text columns, all other columns), read from the schema."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    other = [c for c in df.columns if c not in text]
    return df.select(*text), df.select(*other)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keeps the first column of each (case-insensitive) name."""
    seen, keep = set(), []
    for i, c in enumerate(df.columns):
        if c.lower() not in seen:
            seen.add(c.lower())
            keep.append(i)
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, spread: Column,
                salts: int = 16, how: str = "inner") -> DataFrame:
    """Equi-join where one key value may hold a large share of ``big``.

    ``big`` rows get a salt from ``spread`` (a column that varies within a
    key, e.g. a row id) and ``small`` is replicated once per salt, so a hot
    key's rows are spread over ``salts`` partitions instead of one; the small
    side grows by the factor ``salts`` only.  Both sides are sorted and merged: a
    replicated side that looks small on disk is never held whole by a task.
    """
    b = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt"])
    return b.join(s.hint("merge"), cond, how).drop(b["_salt"]).drop(s["_salt"])
