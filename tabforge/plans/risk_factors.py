"""Fiscal-year maintenance of the risk-factor rules table.

Fiscal years start on 1 October.  Each year the rules of the current fiscal
year are copied into the next one with fresh ids and the run date, once: a
rerun finds the next year loaded and adds nothing.  Rows are checked against
the target's column widths before loading and over-wide rows are set aside
with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.dates import run_stamp
from tabforge.operators.loads import Limit, append_new, path_exists, split_rejects, stamp_created, with_reasons, write_csv
from tabforge.operators.relational import sequential_ids
from tabforge.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 30)

# Target column limits of the risk-factor table: name width in characters,
# comment width in UTF-8 bytes, threshold as decimal(12, 2).
TARGET_LIMITS = {
    "RISK_FACTOR_NM": Limit(chars=30),
    "CRITERIA_COMMENTS_VAL": Limit(bytes=4000),
    "THRESH_AWARD_VAL": Limit(precision=12, scale=2),
}

COLUMNS = ["RISK_FACTOR_ID", "MONITORING_FISCAL_YEAR", "RISK_FACTOR_NM", "CREATION_DT",
           "MOD_DT", "THRESH_AWARD_VAL", "CRITERIA_COMMENTS_VAL"]


def _fy(as_of: dt.date) -> int:
    return as_of.year + (1 if as_of.month >= 10 else 0)


def next_year_guard(rules: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row telling whether the next fiscal year is already loaded."""
    cur = _fy(as_of)
    nxt = cur + 1
    fy = F.col("MONITORING_FISCAL_YEAR")
    counts = rules.where(fy.isin(cur, nxt)).agg(
        F.count_if(fy == cur).alias("current_rows"), F.count_if(fy == nxt).alias("next_rows"))
    return counts.select(
        F.lit(as_of).alias("as_of"),
        F.lit(cur).cast("int").alias("current_fy"),
        F.lit(nxt).cast("int").alias("next_fy"),
        F.col("current_rows").cast("bigint").alias("current_rows"),
        F.col("next_rows").cast("bigint").alias("next_rows"),
        (F.col("next_rows") > 0).alias("already_loaded"))


def roll_forward(rules: DataFrame, as_of: dt.date = DEFAULT_AS_OF, taken: int = 0) -> DataFrame:
    """The current fiscal year's rows as next year's rows.

    New ids continue from the largest id in the whole table (or from ``taken``,
    the largest in the target, if that is more), in old-id order, so they never
    collide even when an older year holds the largest id.  The
    guard comes first: when the next year holds any row the result is empty.
    Only two numbers reach the driver (the largest id and the next year's row
    count), from one aggregate pass over the table.
    """
    cur = _fy(as_of)
    nxt = cur + 1
    fy = F.col("MONITORING_FISCAL_YEAR")
    stats = rules.agg(F.max("RISK_FACTOR_ID").alias("max_id"),
                      F.count_if(fy == nxt).alias("next_rows")).first()
    current = rules.where(fy == cur)
    if stats["next_rows"] or stats["max_id"] is None:
        current = current.limit(0)
    numbered = sequential_ids(current, "RISK_FACTOR_ID", max(stats["max_id"] or 0, taken), "_new_id")
    return numbered.select(
        F.col("_new_id").alias("RISK_FACTOR_ID"),
        F.lit(nxt).cast("int").alias("MONITORING_FISCAL_YEAR"),
        "RISK_FACTOR_NM",
        F.lit(as_of).alias("CREATION_DT"),
        F.lit(as_of).alias("MOD_DT"),
        "THRESH_AWARD_VAL",
        "CRITERIA_COMMENTS_VAL",
        F.col("RISK_FACTOR_ID").alias("source_id"))


def width_rejects(rules: DataFrame, limits=None) -> DataFrame:
    """Every row with ``accepted`` and the failing column names."""
    return with_reasons(rules, limits or TARGET_LIMITS).select("RISK_FACTOR_ID", "accepted", "reasons")


def backfill_created(rules: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fill missing creation dates with the run date, on every row."""
    return stamp_created(rules, "CREATION_DT", as_of).select(*COLUMNS)


def run_roll_forward(spark: SparkSession, base_dir: str, target_path: str, csv_dir: str,
                     quarantine_path: str, as_of: dt.date = DEFAULT_AS_OF,
                     now: dt.datetime | None = None) -> dict:
    """The roll-forward job: guard, copy, CSV copy named with the run stamp,
    width check with a quarantine table, append; returns loaded/total counts.
    The target keeps the years of earlier runs; where the source has no rules
    of the current year, those that an earlier run loaded are copied on."""
    rules = read_table(spark, base_dir, "risk_factors")
    loaded_already = next_year_guard(rules, as_of).first()["already_loaded"]
    taken = 0
    if path_exists(spark, target_path):
        target = spark.read.parquet(target_path)
        guard = next_year_guard(target, as_of).first()
        loaded_already |= guard["already_loaded"]
        taken = target.agg(F.max("RISK_FACTOR_ID")).first()[0] or 0
        if guard["current_rows"] and not next_year_guard(rules, as_of).first()["current_rows"]:
            rules = target
    if loaded_already:
        return {"loaded": 0, "total": 0, "already_loaded": True}
    rows = roll_forward(rules, as_of, taken).cache()
    stamp = run_stamp(now or dt.datetime.now())
    write_csv(rows, f"{csv_dir.rstrip('/')}/risk_factors_{stamp}")
    ok, bad = split_rejects(rows, TARGET_LIMITS)
    bad.write.mode("append").parquet(quarantine_path)
    loaded = append_new(spark, ok.drop("source_id"), target_path, ["RISK_FACTOR_ID"])
    total = rows.count()
    rows.unpersist()
    return {"loaded": loaded, "total": total, "already_loaded": False}


def year_summary(rules: DataFrame) -> DataFrame:
    """Per fiscal year: rows, id range, missing dates and rows too wide for the target."""
    wide = with_reasons(rules, TARGET_LIMITS)
    return wide.groupBy("MONITORING_FISCAL_YEAR").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("RISK_FACTOR_ID").alias("min_id"), F.max("RISK_FACTOR_ID").alias("max_id"),
        F.count_if(F.col("CREATION_DT").isNull()).alias("null_creation_dt"),
        F.count_if(F.col("MOD_DT").isNull()).alias("null_mod_dt"), F.count_if(~F.col("accepted")).alias("too_wide"))


# Queries over a folder of input tables --------------------------------------

def risk_factor_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_summary(read_table(spark, base_dir, "risk_factors"))



def risk_factor_next_year_guard(spark: SparkSession, base_dir: str,
                                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return next_year_guard(read_table(spark, base_dir, "risk_factors"), as_of)


def risk_factor_roll_forward(spark: SparkSession, base_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return roll_forward(read_table(spark, base_dir, "risk_factors"), as_of)


def load_width_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return width_rejects(read_table(spark, base_dir, "risk_factors"))


def created_stamp_backfill(spark: SparkSession, base_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return backfill_created(read_table(spark, base_dir, "risk_factors"), as_of)


# Reference SQL (DuckDB) for the queries above, over views named like the tables.

RISK_FACTOR_NEXT_YEAR_GUARD_SQL = """
SELECT DATE '2025-06-30' AS as_of, 2025 AS current_fy, 2026 AS next_fy,
       count(*) FILTER (WHERE MONITORING_FISCAL_YEAR = 2025) AS current_rows,
       count(*) FILTER (WHERE MONITORING_FISCAL_YEAR = 2026) AS next_rows,
       count(*) FILTER (WHERE MONITORING_FISCAL_YEAR = 2026) > 0 AS already_loaded
FROM risk_factors
"""

RISK_FACTOR_ROLL_FORWARD_SQL = """
SELECT (SELECT max(RISK_FACTOR_ID) FROM risk_factors)
         + row_number() OVER (ORDER BY RISK_FACTOR_ID) AS RISK_FACTOR_ID,
       2026 AS MONITORING_FISCAL_YEAR, RISK_FACTOR_NM,
       DATE '2025-06-30' AS CREATION_DT, DATE '2025-06-30' AS MOD_DT,
       THRESH_AWARD_VAL, CRITERIA_COMMENTS_VAL, RISK_FACTOR_ID AS source_id
FROM risk_factors
WHERE MONITORING_FISCAL_YEAR = 2025
  AND NOT EXISTS (SELECT 1 FROM risk_factors WHERE MONITORING_FISCAL_YEAR = 2026)
"""

LOAD_WIDTH_REJECTS_SQL = """
WITH r AS (
  SELECT RISK_FACTOR_ID,
         list_filter([
           CASE WHEN length(RISK_FACTOR_NM) > 30 THEN 'RISK_FACTOR_NM' END,
           CASE WHEN octet_length(encode(CRITERIA_COMMENTS_VAL)) > 4000 THEN 'CRITERIA_COMMENTS_VAL' END,
           CASE WHEN abs(round(THRESH_AWARD_VAL, 2)) >= 1e10 THEN 'THRESH_AWARD_VAL' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM risk_factors)
SELECT RISK_FACTOR_ID, len(reasons) = 0 AS accepted, reasons FROM r
"""

CREATED_STAMP_BACKFILL_SQL = """
SELECT RISK_FACTOR_ID, MONITORING_FISCAL_YEAR, RISK_FACTOR_NM,
       coalesce(CREATION_DT, DATE '2025-06-30') AS CREATION_DT, MOD_DT,
       THRESH_AWARD_VAL, CRITERIA_COMMENTS_VAL
FROM risk_factors
"""

RISK_FACTOR_YEAR_SUMMARY_SQL = """
SELECT MONITORING_FISCAL_YEAR, count(*) AS row_count, min(RISK_FACTOR_ID) AS min_id, max(RISK_FACTOR_ID) AS max_id,
       count(*) FILTER (CREATION_DT IS NULL) AS null_creation_dt, count(*) FILTER (MOD_DT IS NULL) AS null_mod_dt,
       count(*) FILTER (length(RISK_FACTOR_NM) > 30 OR coalesce(strlen(CRITERIA_COMMENTS_VAL), 0) > 4000
                        OR (THRESH_AWARD_VAL IS NOT NULL
                            AND (NOT isfinite(THRESH_AWARD_VAL) OR abs(round(THRESH_AWARD_VAL, 2)) >= 1e10))) AS too_wide
FROM risk_factors GROUP BY MONITORING_FISCAL_YEAR
"""
