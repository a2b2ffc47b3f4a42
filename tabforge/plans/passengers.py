"""Passenger features for the survival models, and descriptive statistics.

All queries start from one row per passenger (rows equal in PassengerId are
copies, so the collapse shuffles on the id alone).  Statistics are learned on
training rows and applied to train and test alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.codes import cut, lookup
from tabforge.functions.text import contains_flag, first_match, flag
from tabforge.operators import features as fx
from tabforge.operators import profile
from tabforge.operators.relational import distinct_rows, sequential_ids
from tabforge.sources.tables import read_table

# Honorific groups: rare military and clergy titles, French forms of Miss, and
# nobility.  Other titles pass through.
TITLE_GROUPS = {
    "Don": "Rare", "Rev": "Rare", "Major": "Rare", "Col": "Rare", "Capt": "Rare",
    "Mme": "Miss", "Ms": "Miss", "Mlle": "Miss",
    "Lady": "Royal", "Sir": "Royal", "Countess": "Royal", "Jonkheer": "Royal", "Dona": "Royal",
}
TITLE_PATTERN = r"([A-Za-z]+)\."

# Life-stage bins of age, right-closed.
AGE_EDGES = [0, 2, 17, 55, 99]
AGE_LABELS = ["Baby", "Child", "Adult", "Elderly"]
FARE_LABELS = ["Low", "Med", "MedHigh", "High"]

NUMERIC = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
DUMMY_LEVELS = {"Pclass": [1, 2, 3], "Embarked": ["C", "Q", "S"], "age_range": AGE_LABELS}


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per passenger."""
    return distinct_rows(read_table(spark, base_dir, "passengers"), ["PassengerId"])


def is_train() -> Column:
    return F.col("sample") == "train"


def labelled_train(df: DataFrame) -> DataFrame:
    return df.where(is_train() & F.col("Survived").isin(0, 1))


def title(name: str = "Name") -> Column:
    return first_match(name, TITLE_PATTERN)


def title_group(t: Column) -> Column:
    return F.coalesce(lookup(t, TITLE_GROUPS), t)


def age_range(age: str = "Age") -> Column:
    return cut(age, AGE_EDGES, AGE_LABELS)


# Queries ---------------------------------------------------------------------

def passenger_title_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir).select("PassengerId", title().alias("title"))
    return df.select("PassengerId", "title", title_group(F.col("title")).alias("title_group"))


def title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir).withColumn("title_group", title_group(title()))
    return (df.where(F.col("title_group").isNotNull()).groupBy("title_group").agg(
        F.count(F.lit(1)).alias("passengers"), F.count("Survived").alias("survived_known"),
        F.count("Age").alias("age_known"), F.count("Fare").alias("fare_known"),
        F.count("Cabin").alias("cabin_known"), F.count("Embarked").alias("embarked_known")))


def passenger_class_age_median(spark: SparkSession, base_dir: str) -> DataFrame:
    train = passengers(spark, base_dir).where(is_train())
    return train.groupBy("Pclass").agg(F.median("Age").alias("median_age"),
                                       F.count("Age").alias("n_known"))


def embarked_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top value of a per-port count (a report of one row)."""
    train = passengers(spark, base_dir).where(is_train() & F.col("Embarked").isNotNull())
    counts = train.groupBy("Embarked").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("Embarked")).limit(1).select(
        F.col("Embarked").alias("embarked"), "n")


def passenger_age_group_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir)
    imp = fx.GroupMedianImputer("Age", "Pclass", out_col="Age_filled").fit(df.where(is_train()))
    return imp.transform(df).select("PassengerId", "sample", "Age_filled")


def passenger_age_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers(spark, base_dir).select("PassengerId", age_range().alias("age_range"))


def fare_bins(df: DataFrame, train: DataFrame) -> Column:
    q = fx.exact_quantiles(train.where(F.col("Fare").isNotNull()), "Fare", [0.0, 0.25, 0.5, 0.75, 1.0])
    if q[0] is None:
        return F.lit(None).cast("string")
    return cut("Fare", q, FARE_LABELS, include_lowest=True)


def passenger_fare_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir)
    return df.select("PassengerId", fare_bins(df, df.where(is_train())).alias("fare_bin"))


def passenger_label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir)
    train = df.where(is_train())
    mode = fx.ModeImputer(["Embarked"]).fit(train)
    filled, train_filled = mode.transform(df), mode.transform(train)
    enc = fx.LabelEncoder(["Sex", "Embarked"]).fit(train_filled)
    return enc.transform(filled, suffix="_code").select("PassengerId", "Sex_code", "Embarked_code")


def passenger_dummies(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir).withColumn("age_range", age_range())
    dm = fx.Dummies(["Pclass", "Embarked", "age_range"], levels=dict(DUMMY_LEVELS))
    return dm.transform(df).select("PassengerId", *dm.output_columns())


NET_FEATURES = ["Pclass_swapped", "Sex_code", "Age", "Fare", "Embarked_Q", "Embarked_S",
                "Is_Married_Fem", "Is_Firstclass", "Is_kid", "Has_Siblings", "Has_Parent"]


def net_features(df: DataFrame, train: DataFrame) -> DataFrame:
    """The eleven network inputs; statistics from ``train`` (a subset of ``df``
    by PassengerId), applied to every row of ``df``."""
    def stage1(x: DataFrame) -> DataFrame:
        kid = contains_flag("Name", "Master")
        age = F.when(F.col("Age").isNull() & (kid == 1), F.lit(9.0)).otherwise(F.col("Age"))
        age = F.when(age < 1, F.lit(3.0)).otherwise(age)
        return x.withColumns({
            "Is_Married_Fem": contains_flag("Name", "Mrs"), "Is_kid": kid,
            "Is_Firstclass": flag(F.col("Pclass") == 1),
            "Has_Siblings": flag(F.col("SibSp") > 2), "Has_Parent": flag(F.col("Parch") > 1),
            "Pclass_swapped": fx.recode("Pclass", {1: 3, 3: 1}).cast("int"),
            "Sex_code": lookup("Sex", {"female": 0, "male": 1}).cast("int"),
            "Age": age,
        })
    x, t = stage1(df), stage1(train)
    med = fx.MedianImputer(["Age", "Fare"]).fit(t)
    mode = fx.ModeImputer(["Embarked"]).fit(t)
    x = mode.transform(med.transform(x))
    x = x.withColumns({"Embarked_Q": flag(F.col("Embarked") == "Q"), "Embarked_S": flag(F.col("Embarked") == "S")})
    return x


def passenger_net_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir)
    return net_features(df, df.where(is_train())).select("PassengerId", "sample", *NET_FEATURES)


def passenger_l2_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
    return passengers(spark, base_dir).select("PassengerId", *[v.alias(k) for k, v in fx.l2_normalize(cols).items()])


def pair_stats(df: DataFrame, cols) -> DataFrame:
    return profile.pair_correlations(df, cols)


def passenger_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    train = passengers(spark, base_dir).where(is_train())
    return pair_stats(train, NUMERIC)


def top_label_correlations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k report over the 15 unordered pairs (a bounded table)."""
    order = {c: i for i, c in enumerate(NUMERIC)}
    pairs = pair_stats(passengers(spark, base_dir).where(is_train()), NUMERIC)
    ia = lookup("col_a", order)
    ib = lookup("col_b", order)
    kept = pairs.where((ia < ib) & F.col("corr").isNotNull())
    return profile.top_k(kept, F.col("corr"), k, ties=[ia, ib]).select("rank", "col_a", "col_b", "corr")


PCA_COLS = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def pca_whitened(df: DataFrame, fit_rows: DataFrame, cols=PCA_COLS, variance: float = 0.99) -> DataFrame:
    """Fewest principal components explaining ``variance`` of the fit rows,
    whitened.  The d x d covariance comes from one aggregate; projections are
    column expressions.  Without fit rows, or if all are equal, nothing varies
    and no component is needed: the arrays are empty."""
    n, s, p = fx.moment_matrix(fit_rows, cols)[None]
    mean = s / max(n, 1)
    cov = p / max(n, 1) - np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    if vals[0] > 1e-9 * max(1.0, np.abs(mean).max() ** 2):
        k = int(np.searchsorted(np.cumsum(vals) / vals.sum(), variance - 1e-12) + 1)
    else:
        k = 0
    comps = [fx.linear_projection(cols, mean, vecs[:, j] / np.sqrt(vals[j])) for j in range(k)]
    known = F.lit(True)
    for c in cols:
        known = known & F.col(c).isNotNull()
    return df.where(known).select("PassengerId", F.array(*comps).cast("array<double>").alias("pc"))


def passenger_pca_whitened(spark: SparkSession, base_dir: str) -> DataFrame:
    df = passengers(spark, base_dir)
    known = F.lit(True)
    for c in PCA_COLS:
        known = known & F.col(c).isNotNull()
    return pca_whitened(df, df.where(is_train() & known))


FISHER_COLS = ["Pclass", "Sex_num", "Age", "SibSp", "Parch", "Fare"]


def passenger_fisher_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear discriminant direction from per-class moments (one grouped
    aggregate), solved on the driver in d x d, projected as an expression."""
    df = passengers(spark, base_dir).withColumn("Sex_num", flag(F.col("Sex") == "female"))
    known = F.col("Sex").isNotNull()
    for c in FISHER_COLS:
        known = known & F.col(c).isNotNull()
    fit = df.where(is_train() & F.col("Survived").isin(0, 1) & known)
    moments = fx.moment_matrix(fit, FISHER_COLS, by="Survived")
    if 0 not in moments or 1 not in moments:
        return df.limit(0).select("PassengerId", F.lit(None).cast("double").alias("projection"))
    scatter = np.zeros((len(FISHER_COLS),) * 2)
    means, total_n, total_s = {}, 0, np.zeros(len(FISHER_COLS))
    for cls, (n, s, p) in moments.items():
        m = s / n
        means[cls] = m
        scatter += p - n * np.outer(m, m)
        total_n += n
        total_s += s
    scatter /= max(total_n - 2, 1)
    # Rounding leaves a constant column with a tiny scatter; measured in its own scale, that is none.
    scale = np.sqrt(sum(np.diag(p) for _, _, p in moments.values()) / total_n)
    if not scale.all() or total_n < 3 or np.linalg.matrix_rank(scatter / np.outer(scale, scale), tol=1e-9) < len(scatter):
        return df.limit(0).select("PassengerId", F.lit(None).cast("double").alias("projection"))
    w = np.linalg.solve(scatter, means[1] - means[0])
    w = w / np.sqrt(w @ scatter @ w)
    proj = fx.linear_projection(FISHER_COLS, total_s / total_n, w)
    return df.where(known).select("PassengerId", proj.alias("projection"))


def column_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the table as stored: position, type, non-null count and
    row count, from one aggregate."""
    return profile.overview(read_table(spark, base_dir, "passengers"))


def holdout_part(key: str, seed: int, test_size: float) -> Column:
    """'holdout' for a seeded hash share of ``test_size`` of the keys: the
    assignment depends only on the seed and the key."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return F.when(u < test_size, F.lit("holdout")).otherwise(F.lit("fit"))


def holdout_split(spark: SparkSession, base_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    train = passengers(spark, base_dir).where(is_train())
    return train.select("PassengerId", holdout_part("PassengerId", seed, test_size).alias("part"))


def assign_folds(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Shuffled folds of sizes within one of each other: rows are ordered by a
    seeded hash of the key (ties by key) and dealt round-robin.  The ordering
    is numbered range by range, not in one task."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = sequential_ids(df.withColumn("_h", h), "_h", 0, "_rank", tie_cols=[key])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def fold_assignment(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    train = passengers(spark, base_dir).where(is_train()).select("PassengerId")
    return assign_folds(train, "PassengerId", k, seed).select("PassengerId", "fold")


def approx_fare_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    train = passengers(spark, base_dir).where(is_train() & F.col("Fare").isNotNull())
    probs = [0.25, 0.5, 0.75]
    agg = train.agg(fx.approx_quantiles(train, "Fare", probs).alias("v"), F.count(F.lit(1)).alias("n"))
    items = [F.struct(F.lit(p).alias("q"), F.col("v")[i].alias("value"), F.col("n").alias("n"))
             for i, p in enumerate(probs)]
    return agg.select(F.inline(F.array(*items)))


def survival_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four cells from one aggregate of conditional counts (zeros included)."""
    t = labelled_train(passengers(spark, base_dir))
    pred = flag(F.col("Sex") == "female")
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = t.agg(*[F.count_if((F.col("Survived") == a) & (pred == p)).alias(f"c{a}{p}") for a, p in cells])
    items = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").cast("bigint").alias("n"))
             for a, p in cells]
    return agg.select(F.inline(F.array(*items)))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and log loss of the per-sex survival share.  The shares are a
    grouped aggregate joined back null-safely (null sex is its own group)."""
    t = labelled_train(passengers(spark, base_dir))
    shares = t.groupBy("Sex").agg(F.avg("Survived").alias("p")).withColumnRenamed("Sex", "_sex")
    scored = t.join(shares, t["Sex"].eqNullSafe(shares["_sex"]))
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = F.when(F.col("Survived") == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(((F.col("p") > 0.5).cast("int") == F.col("Survived")).cast("double")).alias("accuracy"),
                      F.avg(loss).alias("log_loss"))


# Reference SQL (DuckDB) ------------------------------------------------------

_P = "WITH p AS (SELECT DISTINCT * FROM passengers), t AS (SELECT * FROM p WHERE sample = 'train') "
_TITLE = "NULLIF(regexp_extract(Name, '([A-Za-z]+)\\.', 1), '')"
_GROUP = ("CASE WHEN {t} IN ('Don','Rev','Major','Col','Capt') THEN 'Rare' "
          "WHEN {t} IN ('Mme','Ms','Mlle') THEN 'Miss' "
          "WHEN {t} IN ('Lady','Sir','Countess','Jonkheer','Dona') THEN 'Royal' ELSE {t} END")
_AGE_RANGE = ("CASE WHEN Age > 0 AND Age <= 2 THEN 'Baby' WHEN Age > 2 AND Age <= 17 THEN 'Child' "
              "WHEN Age > 17 AND Age <= 55 THEN 'Adult' WHEN Age > 55 AND Age <= 99 THEN 'Elderly' END")

PASSENGER_TITLE_GROUPS_SQL = _P + f"""
SELECT PassengerId, {_TITLE} AS title, {_GROUP.format(t=_TITLE)} AS title_group FROM p"""

TITLE_COUNTS_SQL = _P + f"""
SELECT {_GROUP.format(t=_TITLE)} AS title_group, count(*) AS passengers, count(Survived) AS survived_known,
       count(Age) AS age_known, count(Fare) AS fare_known, count(Cabin) AS cabin_known,
       count(Embarked) AS embarked_known
FROM p WHERE {_TITLE} IS NOT NULL GROUP BY 1"""

PASSENGER_CLASS_AGE_MEDIAN_SQL = _P + """
SELECT Pclass, median(Age) AS median_age, count(Age) AS n_known FROM t GROUP BY Pclass"""

EMBARKED_MODE_SQL = _P + """
SELECT Embarked AS embarked, count(*) AS n FROM t WHERE Embarked IS NOT NULL
GROUP BY Embarked ORDER BY n DESC, Embarked LIMIT 1"""

PASSENGER_AGE_GROUP_IMPUTE_SQL = _P + """
SELECT p.PassengerId, p.sample, coalesce(p.Age, m.med) AS Age_filled
FROM p LEFT JOIN (SELECT Pclass, median(Age) AS med FROM t GROUP BY Pclass) m USING (Pclass)"""

PASSENGER_AGE_BINS_SQL = _P + f"SELECT PassengerId, {_AGE_RANGE} AS age_range FROM p"

PASSENGER_FARE_QUARTILES_SQL = _P + """,
q AS (SELECT quantile_cont(Fare, [0.0, 0.25, 0.5, 0.75, 1.0]) AS v FROM t WHERE Fare IS NOT NULL)
SELECT PassengerId,
       CASE WHEN Fare >= v[1] AND Fare <= v[2] THEN 'Low' WHEN Fare > v[2] AND Fare <= v[3] THEN 'Med'
            WHEN Fare > v[3] AND Fare <= v[4] THEN 'MedHigh' WHEN Fare > v[4] AND Fare <= v[5] THEN 'High' END
         AS fare_bin
FROM p, q"""

PASSENGER_LABEL_CODES_SQL = _P + """,
mode AS (SELECT Embarked AS m FROM t WHERE Embarked IS NOT NULL GROUP BY Embarked
         ORDER BY count(*) DESC, Embarked LIMIT 1),
sx AS (SELECT Sex, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INT) AS c
       FROM (SELECT DISTINCT Sex FROM t WHERE Sex IS NOT NULL)),
em AS (SELECT e, CAST(row_number() OVER (ORDER BY e) - 1 AS INT) AS c
       FROM (SELECT DISTINCT coalesce(Embarked, (SELECT m FROM mode)) AS e FROM t) WHERE e IS NOT NULL)
SELECT p.PassengerId, sx.c AS Sex_code, em.c AS Embarked_code
FROM p LEFT JOIN sx ON p.Sex = sx.Sex
       LEFT JOIN em ON coalesce(p.Embarked, (SELECT m FROM mode)) = em.e"""

PASSENGER_DUMMIES_SQL = _P + f"""
SELECT PassengerId,
       coalesce(CAST(Pclass = 2 AS INT), 0) AS Pclass_2, coalesce(CAST(Pclass = 3 AS INT), 0) AS Pclass_3,
       coalesce(CAST(Embarked = 'Q' AS INT), 0) AS Embarked_Q, coalesce(CAST(Embarked = 'S' AS INT), 0) AS Embarked_S,
       coalesce(CAST({_AGE_RANGE} = 'Child' AS INT), 0) AS age_range_Child,
       coalesce(CAST({_AGE_RANGE} = 'Adult' AS INT), 0) AS age_range_Adult,
       coalesce(CAST({_AGE_RANGE} = 'Elderly' AS INT), 0) AS age_range_Elderly
FROM p"""

PASSENGER_L2_ROWS_SQL = _P + """,
n AS (SELECT *, sqrt(Pclass^2 + Age^2 + SibSp^2 + Parch^2 + Fare^2) AS nm FROM p)
SELECT PassengerId,
       CASE WHEN nm = 0 THEN Pclass::DOUBLE ELSE Pclass / nm END AS Pclass,
       CASE WHEN nm = 0 THEN Age ELSE Age / nm END AS Age,
       CASE WHEN nm = 0 THEN SibSp::DOUBLE ELSE SibSp / nm END AS SibSp,
       CASE WHEN nm = 0 THEN Parch::DOUBLE ELSE Parch / nm END AS Parch,
       CASE WHEN nm = 0 THEN Fare ELSE Fare / nm END AS Fare
FROM n"""


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC:
        for b in NUMERIC:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER ({both}) AS n, "
                f"CASE WHEN count(*) FILTER ({both}) >= 2 AND stddev_pop({a}) FILTER ({both}) > 0 "
                f"AND stddev_pop({b}) FILTER ({both}) > 0 THEN greatest(-1.0, least(1.0, "
                f"covar_pop({a}, {b}) FILTER ({both}) / (stddev_pop({a}) FILTER ({both}) * "
                f"stddev_pop({b}) FILTER ({both})))) END AS corr FROM t")
    return _P + " UNION ALL ".join(parts)


PASSENGER_CORRELATIONS_SQL = _corr_sql()

SURVIVAL_CONFUSION_MATRIX_SQL = _P + """,
l AS (SELECT Survived AS actual, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS predicted
      FROM t WHERE Survived IN (0, 1)),
g AS (SELECT a AS actual, b AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, b))
SELECT g.actual, g.predicted, count(l.actual) AS n
FROM g LEFT JOIN l ON g.actual = l.actual AND g.predicted = l.predicted GROUP BY 1, 2"""

CLASSIFICATION_METRICS_SQL = _P + """,
l AS (SELECT * FROM t WHERE Survived IN (0, 1)),
s AS (SELECT Sex, avg(Survived) AS p FROM l GROUP BY Sex),
j AS (SELECT l.Survived, s.p, greatest(1e-15, least(1 - 1e-15, s.p)) AS pc
      FROM l JOIN s ON l.Sex IS NOT DISTINCT FROM s.Sex)
SELECT count(*) AS n, avg(CASE WHEN CAST(p > 0.5 AS INT) = Survived THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN Survived = 1 THEN -ln(pc) ELSE -ln(1 - pc) END) AS log_loss
FROM j"""

_ORDER = "CASE {c} " + " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(NUMERIC)) + " END"

TOP_LABEL_CORRELATIONS_SQL = _P + ", pairs AS (" + _corr_sql()[len(_P):] + f""")
SELECT CAST(row_number() OVER (ORDER BY corr DESC, {_ORDER.format(c="col_a")}, {_ORDER.format(c="col_b")}) AS INT) AS rank,
       col_a, col_b, corr
FROM pairs
WHERE {_ORDER.format(c="col_a")} < {_ORDER.format(c="col_b")} AND corr IS NOT NULL
ORDER BY rank LIMIT 10"""

PASSENGER_NET_FEATURES_SQL = _P + """,
s1 AS (
  SELECT *, CASE WHEN contains(Name, 'Master') THEN 1 ELSE 0 END AS Is_kid,
         CASE WHEN Age IS NULL AND contains(Name, 'Master') THEN 9.0 ELSE Age END AS a0
  FROM p),
s2 AS (SELECT *, CASE WHEN a0 < 1 THEN 3.0 ELSE a0 END AS a1 FROM s1),
st AS (SELECT median(a1) AS ma, median(Fare) AS mf FROM s2 WHERE sample = 'train'),
mo AS (SELECT Embarked AS m FROM s2 WHERE sample = 'train' AND Embarked IS NOT NULL
       GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId, sample,
       CAST(CASE Pclass WHEN 1 THEN 3 WHEN 3 THEN 1 ELSE Pclass END AS INT) AS Pclass_swapped,
       CAST(CASE Sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS INT) AS Sex_code,
       coalesce(a1, st.ma) AS Age, coalesce(Fare, st.mf) AS Fare,
       CASE WHEN coalesce(Embarked, (SELECT m FROM mo)) = 'Q' THEN 1 ELSE 0 END AS Embarked_Q,
       CASE WHEN coalesce(Embarked, (SELECT m FROM mo)) = 'S' THEN 1 ELSE 0 END AS Embarked_S,
       CASE WHEN contains(Name, 'Mrs') THEN 1 ELSE 0 END AS Is_Married_Fem,
       CASE WHEN Pclass = 1 THEN 1 ELSE 0 END AS Is_Firstclass,
       Is_kid,
       CASE WHEN SibSp > 2 THEN 1 ELSE 0 END AS Has_Siblings,
       CASE WHEN Parch > 1 THEN 1 ELSE 0 END AS Has_Parent
FROM s2, st"""

_PASSENGER_TYPES = [("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
                    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
                    ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"), ("sample", "string")]

COLUMN_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM passengers" for i, (c, t) in enumerate(_PASSENGER_TYPES))
