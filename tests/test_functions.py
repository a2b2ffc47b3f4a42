"""Column helpers against plain-Python versions, on made-up values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabforge.functions import codes, text
from tabforge.operators import profile, relational


def py_title(s):
    out, prev = [], False
    for ch in s:
        out.append((ch.lower() if prev else ch.upper()) if ch.isalpha() else ch)
        prev = ch.isalpha()
    return "".join(out)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÉ'-3 _.", max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.title_case("s")).collect()]
    assert got == [py_title(v) for v in values]


def test_title_case_examples(spark):
    df = spark.createDataFrame([("O'NEIL-SMITH 3RD",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(text.title_case("s")).collect()] == ["O'Neil-Smith 3Rd", "", None]


def test_cut_right_closed_and_include_lowest(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.5, 2.0, 17.0, 55.0, 99.0, 100.0, None]], "a double")
    got = [r[0] for r in df.select(codes.cut("a", [0, 2, 17, 55, 99], ["B", "C", "A", "E"])).collect()]
    assert got == [None, "B", "B", "C", "A", "E", None, None]
    low = [r[0] for r in df.select(codes.cut("a", [0, 2, 17, 55, 99], ["B", "C", "A", "E"], True)).collect()]
    assert low[0] == "B"


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x", None), (2, "y", 3)], "k int, s string, v int")
    b = spark.createDataFrame([(1, "x", 5), (2, "y", None)], "k int, s string, w int")
    got = sorted(tuple(r) for r in relational.join_fill(a, b, ["k", "s"]).collect())
    assert got == [(1, "x", 0, 5), (2, "y", 3, 0)]
    ok, rest = relational.split_where(a, F.col("v") > 1)
    assert ok.count() == 1 and rest.count() == 1
    t, o = relational.split_by_type(a)
    assert t.columns == ["s"] and o.columns == ["k", "v"]
    assert relational.select_at(a, [2, 0]).columns == ["v", "k"]
    long = relational.unpivot_non_null(a, ["k"], ["v"], "q", "ans")
    assert [tuple(r) for r in long.collect()] == [(2, "v", 3)]


def test_column_and_text_helpers(spark):
    df = spark.createDataFrame([(None, "Heat (1995)", None, 1), (2, "Up", "x", 1)], "n int, title string, t string, m int")
    twice = df.select("n", "title", F.col("t").alias("N"), "m")
    assert [tuple(r) for r in relational.dedupe_columns(twice).collect()] == [(None, "Heat (1995)", 1), (2, "Up", 1)]
    totals = profile.null_totals(df).first()
    assert (totals.sum_missing, totals.max_missing) == (2, 1)
    got = df.select(text.substitute("title", r".*\((\d{4})\).*", "$1"), text.to_load_text("n"), text.add_nullable("n", "m")).collect()
    assert [tuple(r) for r in got] == [("1995", "", 1), ("Up", "2", 3)]
