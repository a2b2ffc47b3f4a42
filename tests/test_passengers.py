import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.plans import passengers as ps
from tests.oracle import assert_same

CASES = [
    ("passenger_title_groups", "PASSENGER_TITLE_GROUPS_SQL"),
    ("title_counts", "TITLE_COUNTS_SQL"),
    ("passenger_class_age_median", "PASSENGER_CLASS_AGE_MEDIAN_SQL"),
    ("embarked_mode", "EMBARKED_MODE_SQL"),
    ("passenger_age_group_impute", "PASSENGER_AGE_GROUP_IMPUTE_SQL"),
    ("passenger_age_bins", "PASSENGER_AGE_BINS_SQL"),
    ("passenger_fare_quartiles", "PASSENGER_FARE_QUARTILES_SQL"),
    ("passenger_label_codes", "PASSENGER_LABEL_CODES_SQL"),
    ("passenger_dummies", "PASSENGER_DUMMIES_SQL"),
    ("passenger_l2_rows", "PASSENGER_L2_ROWS_SQL"),
    ("passenger_correlations", "PASSENGER_CORRELATIONS_SQL"),
    ("survival_confusion_matrix", "SURVIVAL_CONFUSION_MATRIX_SQL"),
    ("classification_metrics", "CLASSIFICATION_METRICS_SQL"),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_passenger_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(ps, query)(spark, base), base, getattr(ps, sql))


def test_holdout_laws(spark, sf001):
    a = {r.PassengerId: r.part for r in ps.holdout_split(spark, sf001).collect()}
    b = {r.PassengerId: r.part for r in ps.holdout_split(spark, sf001).repartition(3).collect()}
    c = {r.PassengerId: r.part for r in ps.holdout_split(spark, sf001, seed=7).collect()}
    assert a == b and a != c
    share = sum(v == "holdout" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.02


def test_fold_laws(spark, sf001):
    folds = {r.PassengerId: r.fold for r in ps.fold_assignment(spark, sf001).collect()}
    sizes = np.bincount(list(folds.values()), minlength=10)
    assert sizes.max() - sizes.min() <= 1 and set(folds.values()) == set(range(10))
    again = {r.PassengerId: r.fold for r in ps.fold_assignment(spark, sf001).collect()}
    other = {r.PassengerId: r.fold for r in ps.fold_assignment(spark, sf001, seed=2).collect()}
    assert folds == again and folds != other


def test_pca_is_whitened(spark, sf001):
    out = ps.passenger_pca_whitened(spark, sf001)
    train = ps.passengers(spark, sf001).where("sample = 'train'").select("PassengerId")
    pcs = np.array([r.pc for r in out.join(train, "PassengerId").collect()])
    assert np.allclose(pcs.mean(axis=0), 0, atol=1e-6)
    assert np.allclose(np.cov(pcs.T, bias=True), np.eye(pcs.shape[1]), atol=1e-6)


def test_fisher_projection_separates(spark, sf001):
    proj = ps.passenger_fisher_projection(spark, sf001)
    labelled = ps.passengers(spark, sf001).where("sample = 'train' AND Survived IS NOT NULL")
    means = {r.Survived: r.m for r in proj.join(labelled, "PassengerId").groupBy("Survived")
             .agg(F.avg("projection").alias("m")).collect()}
    assert means[1] > 0 > means[0]


def test_correlation_laws_and_top(spark, sf001):
    rows = {(r.col_a, r.col_b): r.corr for r in ps.passenger_correlations(spark, sf001).collect()}
    assert len(rows) == 36
    for (a, b), v in rows.items():
        assert v == rows[(b, a)] or abs(v - rows[(b, a)]) < 1e-12
    top = ps.top_label_correlations(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(top[i].corr >= top[i + 1].corr for i in range(9))


def test_column_overview(spark, sf001):
    rows = ps.column_overview(spark, sf001).collect()
    assert [r.column for r in rows][:3] == ["PassengerId", "Survived", "Pclass"]
    assert {r.data_type for r in rows} == {"bigint", "int", "double", "string"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_correlations_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(ps.top_label_correlations(spark, base), base, ps.TOP_LABEL_CORRELATIONS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_net_features_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(ps.passenger_net_features(spark, base), base, ps.PASSENGER_NET_FEATURES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_overview_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(ps.column_overview(spark, base), base, ps.COLUMN_OVERVIEW_SQL)


def test_projections_of_rows_that_do_not_vary(spark, sf001, tmp_path):
    table = ps.read_table(spark, sf001, "passengers")
    known = table.where("Age is not null and Fare is not null and Sex is not null").dropDuplicates(["PassengerId"])
    n = known.count()
    cases = {"flat": known.withColumn("Fare", F.lit(8.05)), "untrained": known.withColumn("sample", F.lit("test")),
             "equal": known.withColumns({c: F.lit(1).cast(known.schema[c].dataType) for c in ps.PCA_COLS})}
    for name, rows in cases.items():
        rows.write.parquet(f"{tmp_path}/{name}/passengers.parquet")
        assert ps.passenger_fisher_projection(spark, f"{tmp_path}/{name}").count() == 0
        sizes = {len(r.pc) for r in ps.passenger_pca_whitened(spark, f"{tmp_path}/{name}").collect()}
        assert sizes == ({0} if name != "flat" else sizes - {0}) and len(sizes) == 1
        assert ps.passenger_pca_whitened(spark, f"{tmp_path}/{name}").count() == n
