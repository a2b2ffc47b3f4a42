import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabforge.plans import risk_factors as rf
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_risk_factor_queries_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(rf.risk_factor_next_year_guard(spark, base), base, rf.RISK_FACTOR_NEXT_YEAR_GUARD_SQL)
    assert_same(rf.risk_factor_roll_forward(spark, base), base, rf.RISK_FACTOR_ROLL_FORWARD_SQL)
    assert_same(rf.load_width_rejects(spark, base), base, rf.LOAD_WIDTH_REJECTS_SQL)
    assert_same(rf.created_stamp_backfill(spark, base), base, rf.CREATED_STAMP_BACKFILL_SQL)


def test_roll_forward_empty_when_next_year_loaded(spark):
    rows = [(1, 2025, "a", None, None, 1.0, None), (9, 2026, "b", None, None, 1.0, None)]
    df = spark.createDataFrame(rows, rf.read_table.__globals__["SCHEMAS"]["risk_factors"])
    assert rf.roll_forward(df, dt.date(2025, 6, 30)).count() == 0
    out = rf.roll_forward(df, dt.date(2024, 10, 1)).collect()  # fiscal 2025 -> 2026 exists
    assert out == []


def test_roll_forward_ids_continue_from_table_max(spark):
    schema = rf.read_table.__globals__["SCHEMAS"]["risk_factors"]
    rows = [(5, 2025, "a", None, None, None, None), (3, 2025, "b", None, None, None, None),
            (100, 2019, "old", None, None, None, None)]
    out = rf.roll_forward(spark.createDataFrame(rows, schema), dt.date(2025, 6, 30))
    got = sorted((r.RISK_FACTOR_ID, r.source_id) for r in out.collect())
    assert got == [(101, 3), (102, 5)]


def test_sequential_ids_many_buckets(spark):
    from tabforge.operators.relational import sequential_ids
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    out = sequential_ids(df, "k", 10, "new", buckets=16)
    got = sorted((r.k, r.new) for r in out.collect())
    assert [n for _, n in got] == list(range(11, 11 + len(got)))


def test_width_rejects_law(spark, sf001):
    out = rf.load_width_rejects(spark, sf001)
    assert out.count() == rf.read_table(spark, sf001, "risk_factors").count()
    assert out.where(F.col("accepted") != (F.size("reasons") == 0)).count() == 0


def test_roll_forward_job_runs_once(spark, sf001):
    import tempfile
    out = tempfile.mkdtemp(prefix="rollforward-")
    first = rf.run_roll_forward(spark, sf001, f"{out}/target", f"{out}/csv", f"{out}/quarantine",
                                now=dt.datetime(2025, 6, 30, 14, 5))
    expected = rf.risk_factor_roll_forward(spark, sf001).count()
    landed = spark.read.parquet(f"{out}/target")
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert first["total"] == expected and first["loaded"] + rejected == expected
    assert landed.count() == first["loaded"]
    assert spark.read.option("header", True).csv(f"{out}/csv/risk_factors_06_30_2025_14_05").count() == expected
    again = rf.run_roll_forward(spark, sf001, f"{out}/target", f"{out}/csv", f"{out}/quarantine")
    assert again["loaded"] == 0


def test_year_summary(spark, sf001, odd):
    from tests.oracle import assert_same
    for base in (sf001, odd):
        assert_same(rf.risk_factor_year_summary(spark, base), base, rf.RISK_FACTOR_YEAR_SUMMARY_SQL)


@pytest.mark.parametrize("source_has_next_year", [True, False])
def test_two_years_into_one_table(spark, tmp_path, source_has_next_year):
    schema = rf.read_table.__globals__["SCHEMAS"]["risk_factors"]
    rows = [(i, 2025, f"r{i}", None, None, 1.0, None) for i in (1, 2, 3)]
    out = [f"{tmp_path}/{n}" for n in ("target", "csv", "quarantine")]

    def run(base, rows, day):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/risk_factors.parquet")
        return rf.run_roll_forward(spark, base, *out, as_of=day, now=dt.datetime(day.year, 6, 30))

    assert run(f"{tmp_path}/a", rows, dt.date(2025, 6, 30))["loaded"] == 3
    later = rows + [(i, 2026, f"r{i}", None, None, 1.0, None) for i in (4, 5, 6)] * source_has_next_year
    assert run(f"{tmp_path}/b", later, dt.date(2026, 6, 30))["loaded"] == 3
    assert not run(f"{tmp_path}/c", later, dt.date(2026, 6, 30))["loaded"]
    landed = [(r.MONITORING_FISCAL_YEAR, r.RISK_FACTOR_ID) for r in spark.read.parquet(out[0]).collect()]
    assert len(landed) == 6 == len({i for _, i in landed}) and [y for y, _ in sorted(landed)] == [2026] * 3 + [2027] * 3
