import pytest
from pyarrow.dataset import dataset
from pyspark.sql import functions as F
from tabforge.operators.relational import salted_join
from tabforge.plans import filing_index as fi
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_queries_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fi.entity_universe_query(spark, base), base, fi.ENTITY_UNIVERSE_SQL)
    assert_same(fi.universe_filing_index(spark, base), base, fi.UNIVERSE_FILING_INDEX_SQL)
    assert_same(fi.latest_amendment(spark, base), base, fi.LATEST_AMENDMENT_SQL)
    assert_same(fi.filing_index_clean(spark, base), base, fi.FILING_INDEX_CLEAN_SQL)
    assert_same(fi.filing_source_resolution(spark, base), base, fi.FILING_SOURCE_RESOLUTION_SQL)
    assert_same(fi.missing_filings(spark, base), base, fi.MISSING_FILINGS_SQL)


def test_distinct_filers_within_tolerance(spark, sf001):
    got = {r.INDEX_YEAR: r for r in fi.approx_distinct_filers(spark, sf001).collect()}
    exact = (fi.read_table(spark, sf001, "filing_index").groupBy("INDEX_YEAR")
             .agg(F.count("*").alias("n"), F.countDistinct("EIN").alias("d")).collect())
    for r in exact:
        assert got[r.INDEX_YEAR].rows == r.n
        assert abs(got[r.INDEX_YEAR].approx_eins - r.d) <= 0.05 * r.d


def test_normalize_ein_edge_cases(spark):
    from tabforge.functions.text import normalize_ein
    vals = ["123456789", "12-3456789", "000000000", "1234567890", "N/A", "", " 12345678",
            "12345678", "0012345678", "123\n", None]
    df = spark.createDataFrame([(v,) for v in vals], "e string")
    got = [r[0] for r in df.select(normalize_ein("e")).collect()]
    assert got == ["123456789", None, None, "1234567890", None, None, None, "012345678",
                   "0012345678", None, None]


def test_clean_index_can_be_written(spark, sf0001, tmp_path):
    fi.filing_index_clean(spark, sf0001).write.parquet(f"{tmp_path}/index")
    stored = dataset(f"{tmp_path}/index", format="parquet").to_table()
    assert {"SUB_DATE", "sub_date"} <= set(stored.column_names) and stored.num_rows
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_replicated_universe_is_never_sent_whole(spark, capsys):
    index = spark.createDataFrame([(1, "000000012")], "RETURN_ID long, EIN string")
    orgs = spark.createDataFrame([("a", "000000012")], "org_id string, ein2 string")
    joined = salted_join(index, orgs, "EIN", "ein2", F.col("RETURN_ID"))
    joined.explain()
    assert joined.count() == 1 and "Broadcast" not in capsys.readouterr().out


def test_organizations_that_share_an_ein_are_named_last(spark):
    """A sponsor's filing stays one row, however many organisations have its EIN."""
    universe = spark.range(50).selectExpr("string(id) AS org_id", "if(id < 49, '000000012', '000000034') AS ein")
    index = spark.range(20).selectExpr(*[f"'x' AS {c}" for c in fi.INDEX_COLUMNS if c not in ("RETURN_ID", "EIN")],
                                       "id AS RETURN_ID", "'000000012' AS EIN", "2021 AS INDEX_YEAR")
    filings = fi.watched_filings(universe, index.union(index))
    assert sorted((r.RETURN_ID, r.organizations) for r in filings.collect()) == [(i, 49) for i in range(20)]
    assert fi.for_organizations(filings, universe).select("org_id", "RETURN_ID").distinct().count() == 20 * 49
    assert fi.watched_index(universe, index.union(index), 2021).count() == 20 * 49
