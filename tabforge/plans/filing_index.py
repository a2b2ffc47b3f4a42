"""The filing index and the watched-organisation universe.

The universe is every organisation with a grant application, paired with its
normalised EIN.  It is small next to the index, so the plans reduce the index
to one year (a pushed-down filter) and to watched EINs (a join whose small
side Spark broadcasts only when its measured size is under the threshold)
before anything wide happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.dates import parse_day
from tabforge.functions.text import normalize_ein
from tabforge.operators.relational import distinct_rows, latest_per_key, salted_join
from tabforge.session import case_sensitive
from tabforge.sources.tables import read_table

INDEX_COLUMNS = ["RETURN_ID", "FILING_TYPE", "EIN", "TAX_PERIOD", "SUB_DATE", "TAXPAYER_NAME",
                 "RETURN_TYPE", "DLN", "OBJECT_ID"]
DEFAULT_YEAR = 2021


def clean_index(index: DataFrame) -> DataFrame:
    """Index rows with repeats collapsed, filing type tidied, submission day
    parsed and a ``valid`` flag (9-digit EIN, 18-digit filing id, a real month).

    Rows equal in RETURN_ID are copies, so the repeat collapse shuffles on
    RETURN_ID alone.
    """
    month = F.col("TAX_PERIOD") % 100
    valid = F.coalesce(F.col("EIN").rlike(r"\A[0-9]{9}\z")
                       & F.col("OBJECT_ID").rlike(r"\A[0-9]{18}\z")
                       & month.between(1, 12), F.lit(False))
    # One select: ``sub_date`` sits beside ``SUB_DATE``, and Spark's
    # case-insensitive withColumn would replace the text column instead.
    cols = [F.upper(F.trim(F.col(c))).alias(c) if c == "FILING_TYPE" else F.col(c)
            for c in INDEX_COLUMNS + ["INDEX_YEAR"]]
    return distinct_rows(index, ["RETURN_ID"]).select(
        *cols, parse_day("SUB_DATE").alias("sub_date"), valid.alias("valid"))


def split_valid(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a cleaned index."""
    return clean.where("valid"), clean.where(~F.col("valid"))


def applied_org_ids(applications: DataFrame) -> DataFrame:
    """Distinct trimmed organisation ids of the applications.  The distinct is a
    partial aggregate, so an organisation with many applications is reduced
    map-side before the shuffle."""
    return (applications.select(F.trim(F.col("org_id")).alias("org_id"))
            .where(F.col("org_id").isNotNull()).distinct())


def entity_universe(applications: DataFrame, organizations: DataFrame) -> DataFrame:
    """Distinct (org_id, ein) of organisations with an application and a valid EIN.

    Both tables grow, and compressed ones look smaller than they are: they are
    merged, so that neither passes through the driver.
    """
    orgs = organizations.select(F.col("id").alias("org_id"), normalize_ein("ein").alias("ein"))
    return (applied_org_ids(applications).join(orgs.hint("merge"), "org_id")
            .where(F.col("ein").isNotNull())
            .select("org_id", "ein").distinct())


def watched_index(universe: DataFrame, index: DataFrame, year: int) -> DataFrame:
    """Index rows of one year for watched organisations, one per (org_id, RETURN_ID).

    The year filter reaches the Parquet scan.  An EIN shared by two
    organisations gives a row for each.  One sponsor EIN may hold a large
    share of the index, so the joins are salted by RETURN_ID: the hot EIN's rows
    spread over many partitions while the small universe is replicated per
    salt.
    """
    filings = watched_filings(universe, index.where(F.col("INDEX_YEAR") == year))
    return for_organizations(filings, universe).select("org_id", *INDEX_COLUMNS)


def watched_filings(universe: DataFrame, index: DataFrame) -> DataFrame:
    """Index rows with the EIN of a watched organisation, once each, and how many ``organizations`` have that EIN.

    Many organisations may share a sponsor's EIN, and the sponsor may hold a large share of the index.
    Loads therefore work on filings and name the organisations last, with ``for_organizations``.
    """
    eins = universe.groupBy(F.col("ein").alias("_universe_ein")).agg(F.count(F.lit(1)).alias("organizations"))
    joined = salted_join(index.select(*INDEX_COLUMNS, "INDEX_YEAR"), eins, "EIN", "_universe_ein", F.col("RETURN_ID"))
    return distinct_rows(joined.drop("_universe_ein"), ["EIN", "RETURN_ID"])


def for_organizations(filings: DataFrame, universe: DataFrame) -> DataFrame:
    """Each filing once for every watched organisation that has its EIN, with the ``org_id``."""
    # Column names are case-insensitive: the universe's ``ein`` is renamed so
    # dropping it cannot drop the index's ``EIN``.
    uni = universe.withColumnRenamed("ein", "_universe_ein")
    return salted_join(filings, uni, "EIN", "_universe_ein", F.col("RETURN_ID")).drop("_universe_ein")


def unmatched(applications: DataFrame, organizations: DataFrame, index: DataFrame, year: int) -> DataFrame:
    """Watched organisations without an index row of the year, and why: ``bad_ein``, or ``no_filing``
    with the last index year that has one.  A bad EIN whose nine digits the index knows is suggested.

    The index is first reduced to one row per EIN, so a sponsor with many rows costs one.
    """
    seen = index.groupBy(F.col("EIN").alias("known")).agg(F.max("INDEX_YEAR").alias("last"), F.max(F.col("INDEX_YEAR") == year).alias("this_year"))
    orgs = applied_org_ids(applications).join(organizations.select(F.col("id").alias("org_id"), "org_name", "ein"), "org_id")
    orgs = orgs.withColumns({"valid": normalize_ein("ein"), "digits": F.regexp_replace("ein", "[^0-9]", "")})
    likely = F.when((F.length("digits") == 9) & F.col("digits").rlike("[1-9]"), F.col("digits"))
    rows = orgs.withColumn("look_up", F.coalesce("valid", likely)).join(seen, F.col("look_up") == F.col("known"), "left")
    bad = F.col("valid").isNull()
    return rows.where(bad | ~F.coalesce("this_year", F.lit(False))).select(
        "org_id", "org_name", "ein", F.when(bad, "bad_ein").otherwise("no_filing").alias("reason"),
        F.when(~bad, F.col("last")).alias("last_index_year"), F.when(bad, F.col("known")).alias("suggested_ein"))


def latest_amendments(watched: DataFrame) -> DataFrame:
    """Highest RETURN_ID per (org_id, TAX_PERIOD) and how many it supersedes."""
    slim = watched.select("org_id", "TAX_PERIOD", "RETURN_ID", "OBJECT_ID", "RETURN_TYPE")
    return latest_per_key(slim, ["org_id", "TAX_PERIOD"], F.col("RETURN_ID"), "superseded") \
        .withColumn("superseded", F.col("superseded").cast("bigint"))


def distinct_filers(index: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per index year: exact row count and an estimate of distinct EINs
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return index.groupBy("INDEX_YEAR").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("EIN", rsd).cast("bigint").alias("approx_eins"))


def archive_year(archive) -> F.Column:
    """Year of an archive named ``efile_<yyyy>_<mm>.zip``."""
    col = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(col, r"efile_([0-9]{4})", 1).try_cast("int")


def top_level_xml(member) -> F.Column:
    col = F.col(member) if isinstance(member, str) else member
    return ~col.contains("/") & col.endswith(".xml")


def source_candidates(docs: DataFrame, year: int) -> DataFrame:
    """Top-level XML members of this year's (tier 1) and last year's (tier 2)
    archives.  Only three narrow columns are read from the documents table."""
    y = archive_year("archive")
    return (docs.select("object_id", "archive", "member")
            .where(top_level_xml("member"))
            .withColumn("_y", y)
            .where(F.col("_y").isin(year, year - 1))
            .select("object_id", "archive",
                    F.when(F.col("_y") == year, F.lit(1)).otherwise(F.lit(2)).alias("tier")))


def resolve_sources(wanted_ids: DataFrame, docs: DataFrame, year: int) -> DataFrame:
    """For each wanted filing id, the lowest tier that has it and, within that
    tier, the archive with the greatest name; tier and archive null if none.

    The choice is a ``max`` over a (negated tier, archive) struct: a hash
    aggregate with a map-side step, so a filing copied into many archives
    costs one row per task before the shuffle.
    """
    return wanted_ids.join(best_sources(wanted_ids, docs, year), "object_id", "left")


def best_sources(wanted_ids: DataFrame, docs: DataFrame, year: int) -> DataFrame:
    """(object_id, tier, archive) of the wanted ids that some archive supplies."""
    cands = source_candidates(docs, year).join(wanted_ids, "object_id", "left_semi")
    return (cands.groupBy("object_id")
            .agg(F.max(F.struct((-F.col("tier")).alias("neg_tier"), F.col("archive"))).alias("b"))
            .select("object_id", (-F.col("b.neg_tier")).cast("int").alias("tier"),
                    F.col("b.archive").alias("archive")))


def missing_rows(watched: DataFrame, docs: DataFrame, year: int) -> DataFrame:
    """Watched (org_id, OBJECT_ID) that no archive of the year or the year
    before supplies."""
    have = source_candidates(docs, year).select(F.col("object_id").alias("OBJECT_ID"))
    slim = watched.select("org_id", "OBJECT_ID", "EIN", "RETURN_ID")
    return (slim.join(have, "OBJECT_ID", "left_anti")
            .groupBy("org_id", "OBJECT_ID")
            .agg(F.min("EIN").alias("EIN"), F.min("RETURN_ID").alias("RETURN_ID")))


# Queries over a folder of input tables --------------------------------------

def _universe(spark, base_dir):
    return entity_universe(read_table(spark, base_dir, "applications"),
                           read_table(spark, base_dir, "organizations"))


def _watched(spark, base_dir, year):
    return watched_index(_universe(spark, base_dir), read_table(spark, base_dir, "filing_index"), year)


def filing_index_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned index.  It has both SUB_DATE and sub_date, which only a case-sensitive session can write."""
    return clean_index(read_table(case_sensitive(spark), base_dir, "filing_index"))


def entity_universe_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _universe(spark, base_dir)


def universe_filing_index(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _watched(spark, base_dir, year)


def unmatched_organizations(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return unmatched(read_table(spark, base_dir, "applications"), read_table(spark, base_dir, "organizations"),
                     read_table(spark, base_dir, "filing_index"), year)


def latest_amendment(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return latest_amendments(_watched(spark, base_dir, year))


def approx_distinct_filers(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_filers(read_table(spark, base_dir, "filing_index"))


def filing_source_resolution(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    wanted = _watched(spark, base_dir, year).select(F.col("OBJECT_ID").alias("object_id")).distinct()
    return resolve_sources(wanted, read_table(spark, base_dir, "filing_docs"), year)


def missing_filings(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return missing_rows(_watched(spark, base_dir, year), read_table(spark, base_dir, "filing_docs"), year)


# Reference SQL (DuckDB) ------------------------------------------------------

UNIVERSE_CTE = """
universe AS (
  SELECT DISTINCT o.id AS org_id,
         CASE WHEN length(o.ein) < 9 THEN lpad(o.ein, 9, '0') ELSE o.ein END AS ein
  FROM (SELECT DISTINCT trim(org_id, ' ') AS org_id FROM applications WHERE org_id IS NOT NULL) a
  JOIN organizations o ON o.id = a.org_id
  WHERE regexp_full_match(o.ein, '[0-9]+') AND ltrim(o.ein, '0') <> ''
)"""

WATCHED_CTE = UNIVERSE_CTE + """,
watched AS (
  SELECT DISTINCT u.org_id, i.RETURN_ID, i.FILING_TYPE, i.EIN, i.TAX_PERIOD, i.SUB_DATE,
         i.TAXPAYER_NAME, i.RETURN_TYPE, i.DLN, i.OBJECT_ID
  FROM filing_index i JOIN universe u ON i.EIN = u.ein
  WHERE i.INDEX_YEAR = 2021
)"""

ENTITY_UNIVERSE_SQL = "WITH " + UNIVERSE_CTE + " SELECT org_id, ein FROM universe"

UNIVERSE_FILING_INDEX_SQL = "WITH " + WATCHED_CTE + " SELECT * FROM watched"

UNMATCHED_ORGANIZATIONS_SQL = """
WITH orgs AS (
  SELECT o.id AS org_id, o.org_name, o.ein,
         CASE WHEN regexp_full_match(o.ein, '[0-9]*[1-9][0-9]*') THEN CASE WHEN length(o.ein) < 9 THEN lpad(o.ein, 9, '0') ELSE o.ein END END AS valid,
         regexp_replace(o.ein, '[^0-9]', '', 'g') AS digits
  FROM organizations o WHERE o.id IN (SELECT trim(org_id, ' ') FROM applications))
SELECT org_id, org_name, ein, CASE WHEN valid IS NULL THEN 'bad_ein' ELSE 'no_filing' END AS reason,
       (SELECT max(INDEX_YEAR) FROM filing_index i WHERE i.EIN = valid) AS last_index_year,
       CASE WHEN valid IS NULL AND length(digits) = 9 AND digits <> '000000000' AND digits IN (SELECT EIN FROM filing_index)
            THEN digits END AS suggested_ein
FROM orgs WHERE valid IS NULL OR valid NOT IN (SELECT EIN FROM filing_index WHERE INDEX_YEAR = 2021)
"""

LATEST_AMENDMENT_SQL = "WITH " + WATCHED_CTE + """
SELECT org_id, TAX_PERIOD, max(RETURN_ID) AS RETURN_ID,
       arg_max(OBJECT_ID, RETURN_ID) AS OBJECT_ID, arg_max(RETURN_TYPE, RETURN_ID) AS RETURN_TYPE,
       count(*) - 1 AS superseded
FROM watched GROUP BY org_id, TAX_PERIOD
"""

FILING_INDEX_CLEAN_SQL = """
SELECT DISTINCT RETURN_ID, upper(trim(FILING_TYPE, ' ')) AS FILING_TYPE, EIN, TAX_PERIOD, SUB_DATE,
       TAXPAYER_NAME, RETURN_TYPE, DLN, OBJECT_ID, INDEX_YEAR,
       CASE WHEN regexp_full_match(SUB_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(SUB_DATE, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(SUB_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(SUB_DATE, '%m/%d/%Y')::DATE END AS sub_date,
       coalesce(regexp_full_match(EIN, '[0-9]{9}') AND regexp_full_match(OBJECT_ID, '[0-9]{18}')
                AND TAX_PERIOD % 100 BETWEEN 1 AND 12, false) AS valid
FROM filing_index
"""

CANDIDATES_CTE = """
cands AS (
  SELECT object_id, archive,
         CASE WHEN TRY_CAST(regexp_extract(archive, 'efile_([0-9]{4})', 1) AS INT) = 2021 THEN 1 ELSE 2 END AS tier
  FROM filing_docs
  WHERE strpos(member, '/') = 0 AND ends_with(member, '.xml')
    AND TRY_CAST(regexp_extract(archive, 'efile_([0-9]{4})', 1) AS INT) IN (2021, 2020)
)"""

FILING_SOURCE_RESOLUTION_SQL = "WITH " + WATCHED_CTE + "," + CANDIDATES_CTE + """,
wanted AS (SELECT DISTINCT OBJECT_ID AS object_id FROM watched),
best AS (
  SELECT object_id, min(tier) AS tier FROM cands GROUP BY object_id
)
SELECT w.object_id, b.tier,
       (SELECT max(c.archive) FROM cands c WHERE c.object_id = w.object_id AND c.tier = b.tier) AS archive
FROM wanted w LEFT JOIN best b USING (object_id)
"""

MISSING_FILINGS_SQL = "WITH " + WATCHED_CTE + "," + CANDIDATES_CTE + """
SELECT org_id, OBJECT_ID, min(EIN) AS EIN, min(RETURN_ID) AS RETURN_ID
FROM watched w
WHERE NOT EXISTS (SELECT 1 FROM cands c WHERE c.object_id = w.OBJECT_ID)
GROUP BY org_id, OBJECT_ID
"""
