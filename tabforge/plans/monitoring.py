"""One row per watched organisation for the people who monitor it: its applications, its latest filing's
finances, the highest pay, and concerns about audit and governance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.text import add_nullable
from tabforge.operators.relational import latest_per_key
from tabforge.plans import filing_docs as fd
from tabforge.plans import filing_index as fi
from tabforge.plans import filing_load as fl
from tabforge.session import cut_lineage

FILING = ["TAX_PERIOD", "RETURN_ID", "form", "total_rev", "total_exp", "total_assets", "total_liabilities"]


def applicants(applications: DataFrame, organizations: DataFrame) -> DataFrame:
    """Registered organisations with an application: how many they have, and the day of the latest."""
    applied = applications.groupBy(F.trim("org_id").alias("org_id")).agg(
        F.count(F.lit(1)).alias("applications"), F.max("submitted_at").cast("date").alias("last_applied"))
    return organizations.select(F.col("id").alias("org_id"), "org_name").join(applied, "org_id")


def top_pay(docs: DataFrame) -> DataFrame:
    """Per document, the most that one person got from the organisation and related ones together."""
    org, rel = (F.col(f"total_990_{side}").cast("decimal(19,0)") for side in ("org", "rel"))
    return (fd.people(fd.usable_documents(docs)).groupBy("object_id", "archive")
            .agg(F.max(add_nullable(org, rel).cast("decimal(20,0)")).alias("top_pay")))


def concerns() -> Column:
    """What a monitor should look at, in the order of the report.  Missing answers raise nothing."""
    raised = {
        "no_filing": F.col("RETURN_ID").isNull(),
        "audit_not_done": (F.col("audit_req") == "Yes") & (F.col("audit_done") == "No"),
        "no_conflict_policy": F.col("conflict_int") == "No",
        "asset_diversion": F.col("diversion_assets") == "Yes",
        "liabilities_exceed_assets": F.col("total_liabilities") > F.col("total_assets"),
    }
    return F.array_compact(F.array(*[F.when(holds, name) for name, holds in raised.items()]))


def monitoring_report(tables: fl.Tables) -> DataFrame:
    """A row per organisation with an application; without a filing its finances are null."""
    applications, organizations, _, docs = tables
    rows = fl.filings_all_years(tables, fl.DEFAULT_AS_OF)
    kept = ["EIN", *FILING, "audit_req", "audit_done", "conflict_int", "diversion_assets", "OBJECT_ID", "archive"]
    latest = latest_per_key(rows.select(*kept, "INDEX_YEAR"), ["EIN"], F.struct("TAX_PERIOD", "RETURN_ID", "INDEX_YEAR"))
    # Kept, so that pay is read from the documents of these filings alone.
    latest = cut_lineage(latest.withColumnRenamed("OBJECT_ID", "object_id"))
    pay = top_pay(docs.join(latest.select("object_id", "archive").distinct(), ["object_id", "archive"], "left_semi"))
    # Organisations that share an EIN share its latest filing.
    newest = fi.for_organizations(latest.join(pay, ["object_id", "archive"], "left"), fi.entity_universe(applications, organizations))
    return (applicants(applications, organizations).join(newest, "org_id", "left")
            .select("org_id", "org_name", "applications", "last_applied", *FILING, "top_pay", concerns().alias("concerns")))


def organization_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring_report(fl.read_inputs(spark, base_dir))
