"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps identifiers such as
EINs and filing ids as text, so leading zeros and all 18 digits survive, and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILING_INDEX = _schema(
    ("RETURN_ID", L), ("FILING_TYPE", S), ("EIN", S), ("TAX_PERIOD", I), ("SUB_DATE", S),
    ("TAXPAYER_NAME", S), ("RETURN_TYPE", S), ("DLN", S), ("OBJECT_ID", S), ("INDEX_YEAR", I))

ORGANIZATIONS = _schema(("id", S), ("ein", S), ("org_name", S))

APPLICATIONS = _schema(("app_id", L), ("org_id", S), ("program", S), ("submitted_at", TS))

FILING_DOCS = _schema(("object_id", S), ("archive", S), ("member", S), ("xml", S))

ARCHIVE_PAGES = _schema(("page_id", L), ("url", S), ("html", S))

API_RESPONSES = _schema(("ein", S), ("http_status", I), ("body", S), ("fetched_at", TS))

RISK_FACTORS = _schema(
    ("RISK_FACTOR_ID", L), ("MONITORING_FISCAL_YEAR", I), ("RISK_FACTOR_NM", S),
    ("CREATION_DT", DT), ("MOD_DT", DT), ("THRESH_AWARD_VAL", D), ("CRITERIA_COMMENTS_VAL", S))

QUESTIONS = [f"q{i:02d}" for i in range(1, 85)]
GRANT_ANSWERS = _schema(("GrntId", S), ("StatusCd", S), ("RiskLevel", S), *[(q, S) for q in QUESTIONS])

PRIORITIES = _schema(("FIELDS", S), ("PRIORITY", S))

PASSENGERS = _schema(
    ("PassengerId", L), ("Survived", I), ("Pclass", I), ("Name", S), ("Sex", S), ("Age", D),
    ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D), ("Cabin", S), ("Embarked", S),
    ("sample", S))

HOUSE_LONGS = ["MSSubClass", "MoSold", "YrSold", "OverallQual", "OverallCond", "YearBuilt",
               "FullBath", "HalfBath", "BsmtFullBath", "BsmtHalfBath", "BedroomAbvGr",
               "KitchenAbvGr", "TotRmsAbvGrd", "Fireplaces", "GarageCars"]
HOUSE_AREAS = ["GrLivArea", "TotalBsmtSF", "BsmtUnfSF", "LotFrontage", "LotArea", "MasVnrArea",
               "GarageArea", "PoolArea", "EnclosedPorch", "OpenPorchSF", "ScreenPorch",
               "WoodDeckSF", "MiscVal"]
HOUSE_TEXTS = ["BsmtCond", "BsmtQual", "BsmtExposure", "BsmtFinType1", "BsmtFinType2",
               "ExterCond", "ExterQual", "FireplaceQu", "Functional", "GarageCond", "GarageQual",
               "HeatingQC", "KitchenQual", "LandSlope", "LotShape", "PavedDrive", "PoolQC",
               "Street", "Utilities", "Alley", "CentralAir", "Condition1", "Condition2", "Fence",
               "GarageType", "GarageFinish", "MasVnrType", "MiscFeature", "SaleCondition",
               "Neighborhood", "Unused1"]
HOUSES = _schema(("Id", L), *[(c, L) for c in HOUSE_LONGS], *[(c, D) for c in HOUSE_AREAS],
                 *[(c, S) for c in HOUSE_TEXTS], ("SalePrice", D), ("sample", S))

SCHEMAS: dict[str, T.StructType] = {
    "filing_index": FILING_INDEX,
    "organizations": ORGANIZATIONS,
    "applications": APPLICATIONS,
    "filing_docs": FILING_DOCS,
    "archive_pages": ARCHIVE_PAGES,
    "api_responses": API_RESPONSES,
    "risk_factors": RISK_FACTORS,
    "grant_answers": GRANT_ANSWERS,
    "priorities": PRIORITIES,
    "passengers": PASSENGERS,
    "houses": HOUSES,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when one is
    known (columns bind by name; types are enforced), else as stored."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
