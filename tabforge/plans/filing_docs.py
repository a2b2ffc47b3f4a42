"""Form 990 filing documents: parse once, extract sections, assemble rows.

Each archive member is one XML document rooted at ``Return`` with a header
part and one form (``IRS990``, ``IRS990EZ`` or ``IRS990PF``), plus optional
schedules.  A declarative field map (the ``Section`` tables below) names, per
output column, the leaf it comes from on each form; the ``from_xml`` schema is
derived from it, so every document is parsed exactly once, inside the JVM, and
only the leaves the map names are materialised.  Every leaf is read as text (with
entities decoded, untrimmed) and typed afterwards, so a bad amount becomes a
null plus a recorded reason instead of a failed job.

Documents that are not top-level XML members, not well-formed, or not rooted
at ``Return`` are set aside with a reason.  Versions before 2013 are not
supported: they keep their ids and form but no extracted values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.dates import year_of_iso_date
from tabforge.functions.text import bad_amount, title_case, to_amount, yes_no
from tabforge.plans.filing_index import top_level_xml
from tabforge.sources.tables import read_table

S = T.StringType()

# Header leaves under Return/ReturnHeader990x/returnheader990x_part_i.
HEADER_LEAVES = ["ein", "BsnssNm_BsnssNmLn1Txt", "USAddrss_CtyNm", "USAddrss_SttAbbrvtnCd",
                 "RtrnHdr_TxYr", "RtrnHdr_TxPrdEndDt"]


@dataclass(frozen=True)
class Field:
    """One output column: its leaf on the full form and on the EZ form (None
    where that form has no such value)."""

    name: str
    full: str | None
    ez: str | None


@dataclass(frozen=True)
class Section:
    """A group of fields read from one part of each form."""

    name: str
    full_part: str | None
    ez_part: str | None
    fields: tuple[Field, ...]
    kind: str  # "amount" or "indicator"


# Field map of the filing sections: output column, Form 990 leaf, Form 990-EZ leaf.
SUMMARY = Section("summary", "part_i", "ez_part_i", (
    Field("total_rev", "CYTtlRvnAmt", "TtlRvnAmt"),
    Field("total_exp", "CYTtlExpnssAmt", "TtlExpnssAmt"),
    Field("net_assets", "NtAsstsOrFndBlncsEOYAmt", "NtAsstsOrFndBlncsEOYAmt"),
    Field("grants_contrbtns", "CYCntrbtnsGrntsAmt", "CntrbtnsGftsGrntsEtcAmt"),
    Field("service_rev", "CYPrgrmSrvcRvnAmt", "PrgrmSrvcRvnAmt"),
    Field("invstmnt_income", "CYInvstmntIncmAmt", "InvstmntIncmAmt"),
    Field("other_rev", "CYOthrRvnAmt", "OthrRvnTtlAmt"),
    Field("salaries_exp", "CYSlrsCmpEmpBnftPdAmt", "SlrsOthrCmpEmplBnftAmt"),
    Field("grants_paid_exp", "CYGrntsAndSmlrPdAmt", "GrntsAndSmlrAmntsPdAmt"),
    Field("tot_fundraising_exp", "CYTtlFndrsngExpnsAmt", "SpclEvntsDrctExpnssAmt"),
    Field("other_exp", "CYOthrExpnssAmt", "OthrExpnssTtlAmt"),
    Field("num_staff", "TtlEmplyCnt", None),
), "amount")

BALANCE = Section("balance", "part_x", "ez_part_ii", (
    Field("un_net_assets", "UnrstrctdNtAssts_EOYAmt", None),
    Field("total_assets", "TtlAssts_EOYAmt", "Frm990TtlAssts_EOYAmt"),
    Field("total_liabilities", "TtlLblts_EOYAmt", "SmOfTtlLblts_EOYAmt"),
    Field("cash_boy", "CshNnIntrstBrng_BOYAmt", "CshSvngsAndInvstmnts_BOYAmt"),
    Field("cash_eoy", "CshNnIntrstBrng_EOYAmt", "CshSvngsAndInvstmnts_EOYAmt"),
    Field("savings_boy", "SvngsAndTmpCshInvst_BOYAmt", None),
    Field("savings_eoy", "SvngsAndTmpCshInvst_EOYAmt", None),
    Field("grants_receivable", "PldgsAndGrntsRcvbl_EOYAmt", None),
    Field("accts_receivable", "AccntsRcvbl_EOYAmt", None),
    Field("investments", "InvstmntsPrgrmRltd_EOYAmt", "CshSvngsAndInvstmnts_EOYAmt"),
    Field("land_bldg_equip", "LndBldgEqpCstOrOthrBssAmt", "LndAndBldngs_EOYAmt"),
), "amount")

EXPENSE = Section("expense", "part_ix", None, (
    Field("depreciation", "DprctnDpltn_TtlAmt", None),
), "amount")

GOVERNANCE = Section("governance", "part_vi", None, (
    Field("conflict_int", "CnflctOfIntrstPlcyInd", None),
    Field("disclose_int", "AnnlDsclsrCvrdPrsnInd", None),
    Field("monitor_complnce", "RglrMntrngEnfrcInd", None),
    Field("diversion_assets", "MtrlDvrsnOrMssInd", None),
), "indicator")

AUDIT = Section("audit", "part_xii", None, (
    Field("audit_req", "FdrlGrntAdtRqrdInd", None),
    Field("audit_done", "FdrlGrntAdtPrfrmdInd", None),
), "indicator")

SECTIONS = (SUMMARY, BALANCE, EXPENSE, GOVERNANCE, AUDIT)

# Schedule J people: output stem, leaf paid by the filing organisation, leaf
# paid by related organisations.
PERSON_GROUP = "SkdJRltdOrgOffcrTrstKyEmpl"
COMPENSATION = (
    ("base", "BsCmpnstnFlngOrgAmt", "CmpnstnBsdOnRltdOrgsAmt"),
    ("bonus", "BnsFlngOrgnztnAmnt", "BnsRltdOrgnztnsAmt"),
    ("other", "OthrCmpnstnFlngOrgAmt", "OthrCmpnstnRltdOrgsAmt"),
    ("defer", "DfrrdCmpnstnFlngOrgAmt", "DfrrdCmpRltdOrgsAmt"),
    ("nontax_ben", "NntxblBnftsFlngOrgAmt", "NntxblBnftsRltdOrgsAmt"),
    ("total_990", "TtlCmpnstnFlngOrgAmt", "TtlCmpnstnRltdOrgsAmt"),
    ("prev_rep", "CmpRprtPrr990FlngOrgAmt", "CmpRprtPrr990RltdOrgsAmt"),
)
COMPENSATION_COLUMNS = [f"{stem}_{side}" for stem, _, _ in COMPENSATION for side in ("org", "rel")]

HEADER_COLUMNS = ["ein", "name", "dba", "city", "state", "tax_year", "fiscal_year"]
SECTION_COLUMNS = [f.name for s in SECTIONS for f in s.fields]
ASSEMBLY_COLUMNS = HEADER_COLUMNS + SECTION_COLUMNS
FIRST_SUPPORTED_YEAR = 2013


def _struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in dict.fromkeys(names)])


def document_schema() -> T.StructType:
    """The ``from_xml`` schema of a filing, derived from the field maps."""
    full_parts = {s.full_part: [f.full for f in s.fields if f.full] for s in SECTIONS if s.full_part}
    ez_parts = {s.ez_part: [f.ez for f in s.fields if f.ez] for s in SECTIONS if s.ez_part}
    person = _struct(["PrsnNm", "BsnssNmLn1Txt", "TtlTxt"] + [leaf for _, a, b in COMPENSATION for leaf in (a, b)])
    return T.StructType([
        T.StructField("_returnVersion", S, True),
        T.StructField("ReturnHeader990x", T.StructType([
            T.StructField("returnheader990x_part_i", _struct(HEADER_LEAVES), True)]), True),
        T.StructField("IRS990", T.StructType(
            [T.StructField(p, _struct(leaves), True) for p, leaves in full_parts.items()]), True),
        T.StructField("IRS990EZ", T.StructType(
            [T.StructField(p, _struct(leaves), True) for p, leaves in ez_parts.items()]), True),
        T.StructField("IRS990ScheduleJ", T.StructType([
            T.StructField(PERSON_GROUP, T.ArrayType(person, True), True)]), True),
        T.StructField("_corrupt_record", S, True),
    ])


XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false", "rowTag": "Return"}

# Comments, processing instructions and space, as they may stand around the root element.
ASIDE = r"(?:<!--(?s:.*?)-->|<\?(?s:.*?)\?>|\s)"
# What may precede the root element: a byte-order mark, asides and a document type.
PROLOG = r"\A\x{FEFF}?" + ASIDE + r"*+(?:<!DOCTYPE(?:[^\[>]|\[[^\]]*\])*>" + ASIDE + "*+)?"
ROOT_NAME = r"\A<([A-Za-z_][\w.\-]*)"
ONLY_ASIDES = r"\A" + ASIDE + r"*+\z"


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per member with ``reason`` (null when usable) and the parsed
    document ``d``.  Reasons, first failing: not_top_level_xml, malformed_xml,
    no_return."""
    body = F.regexp_replace("xml", PROLOG, "")
    parsed = F.from_xml(body, document_schema(), XML_OPTIONS)
    top = top_level_xml("member")
    root = F.regexp_extract(body, ROOT_NAME, 1)
    # The parser stops at the end of the root element; only asides may follow it.
    # An end tag in a comment or a CDATA section is text.
    marked = F.col("xml").contains("<!--") | F.col("xml").contains("<![CDATA[")
    tags = F.when(marked, F.regexp_replace("xml", r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", " ")).otherwise(F.col("xml"))
    after = F.try_element_at(F.split(tags, r"</Return\s*>", 2), F.lit(2))
    trailing = (root == "Return") & F.coalesce(~after.rlike(ONLY_ASIDES), F.lit(False))
    # The parse sits behind a one-row generator: the optimizer would otherwise
    # inline it into every field reference and parse each document many times.
    out = docs.select("object_id", "archive", "member",
                      F.explode(F.array(F.when(top, parsed))).alias("d"), root.alias("_root"), top.alias("_top"),
                      trailing.alias("_trailing"))
    reason = (F.when(~F.col("_top"), F.lit("not_top_level_xml"))
              .when(F.col("d._corrupt_record").isNotNull() | F.col("_trailing"), F.lit("malformed_xml"))
              .when(F.col("_root") != "Return", F.lit("no_return")))
    return out.withColumn("reason", reason).drop("_root", "_top", "_trailing")


def usable_documents(docs: DataFrame) -> DataFrame:
    """Parsed, well-formed top-level documents with version, support and form."""
    return with_form(parse_documents(docs).where(F.col("reason").isNull())).drop("reason")


def with_form(parsed: DataFrame) -> DataFrame:
    """Parsed documents with version, support and form."""
    version = F.col("d._returnVersion")
    vyear = F.regexp_extract(version, r"\A([0-9]{4})", 1).try_cast("int")
    form = (F.when(F.col("d.IRS990").isNotNull(), F.lit("990"))
            .when(F.col("d.IRS990EZ").isNotNull(), F.lit("990EZ"))
            .otherwise(F.lit("other")))
    return parsed.select("object_id", "archive", "reason", "d", version.alias("version"),
                         F.coalesce(vyear >= FIRST_SUPPORTED_YEAR, F.lit(False)).alias("supported"),
                         form.alias("form"))


def _leaf(section: Section, field: Field) -> Column:
    """The field's raw text for the document's form."""
    full = F.col(f"d.IRS990.{section.full_part}.{field.full}") if field.full else F.lit(None).cast(S)
    ez = (F.col(f"d.IRS990EZ.{section.ez_part}.{field.ez}")
          if (field.ez and section.ez_part) else F.lit(None).cast(S))
    return (F.when(F.col("form") == "990", full).when(F.col("form") == "990EZ", ez)
            .otherwise(F.lit(None).cast(S)))


def header_columns() -> list[Column]:
    """Header fields; null for unsupported documents."""
    h = "d.ReturnHeader990x.returnheader990x_part_i"
    sup = F.col("supported")
    return [
        F.when(sup, F.col(f"{h}.ein")).alias("ein"),
        F.when(sup, title_case(F.col(f"{h}.BsnssNm_BsnssNmLn1Txt"))).alias("name"),
        F.when(sup, F.col(f"{h}.BsnssNm_BsnssNmLn1Txt")).alias("dba"),
        F.when(sup, title_case(F.col(f"{h}.USAddrss_CtyNm"))).alias("city"),
        F.when(sup, F.upper(F.col(f"{h}.USAddrss_SttAbbrvtnCd"))).alias("state"),
        F.when(sup & F.col(f"{h}.RtrnHdr_TxYr").rlike(r"\A[0-9]+\z"),
               F.col(f"{h}.RtrnHdr_TxYr").try_cast("int")).alias("tax_year"),
        F.when(sup, year_of_iso_date(F.col(f"{h}.RtrnHdr_TxPrdEndDt"))).cast("int").alias("fiscal_year"),
    ]


def section_columns(section: Section) -> list[Column]:
    """Typed values of one section for the document's form."""
    cols = []
    for f in section.fields:
        raw = _leaf(section, f)
        typed = to_amount(raw) if section.kind == "amount" else yes_no(raw)
        cols.append(typed.alias(f.name))
    return cols


def bad_fields(*sections: Section) -> Column:
    """Names of amount columns whose leaf is present but not a whole number,
    in column order."""
    flags = [F.when(bad_amount(_leaf(s, f)), F.lit(f.name)) for s in sections for f in s.fields]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _missing(path: str) -> Column:
    return F.col(path).isNull()


def failure_flags() -> list[Column]:
    """Per section, true when its part is absent (present but empty is not)."""
    is_ez = F.col("form") == "990EZ"
    header = _missing("d.ReturnHeader990x.returnheader990x_part_i")
    summary = F.when(is_ez, _missing("d.IRS990EZ.ez_part_i")).otherwise(_missing("d.IRS990.part_i"))
    balance = F.when(is_ez, _missing("d.IRS990EZ.ez_part_ii")).otherwise(_missing("d.IRS990.part_x"))
    full_only = {"expense_missing": "part_ix", "governance_missing": "part_vi", "audit_missing": "part_xii"}
    cols = [header.alias("header_missing"), summary.alias("summary_missing"), balance.alias("balance_missing")]
    cols += [F.when(is_ez, F.lit(False)).otherwise(_missing(f"d.IRS990.{p}")).alias(n)
             for n, p in full_only.items()]
    return cols


FLAG_COLUMNS = ["header_missing", "summary_missing", "balance_missing", "expense_missing",
                "governance_missing", "audit_missing"]


def with_rejection(df: DataFrame) -> DataFrame:
    """Adds the six failure flags, ``rejected`` and ``missing_sections``
    (names of absent sections) for supported 990 and 990-EZ documents."""
    out = df.select("*", *failure_flags())
    names = F.filter(F.array(*[F.when(F.col(c), F.lit(c.replace("_missing", ""))) for c in FLAG_COLUMNS]),
                     lambda x: x.isNotNull())
    applies = F.col("supported") & F.col("form").isin("990", "990EZ")
    return (out.withColumn("missing_sections", F.when(applies, names).otherwise(F.array().cast("array<string>")))
            .withColumn("rejected", applies & (F.size("missing_sections") > 0)))


def assemble(usable: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All usable documents as one row of header and section fields, with
    ``rejected`` and ``missing_sections``.  Unsupported versions keep only
    their ids and form; form ``other`` keeps its header only.  ``keep`` names
    further columns to carry."""
    marked = with_rejection(usable)
    sup = F.col("supported")
    full_or_ez = sup & F.col("form").isin("990", "990EZ")
    section_cols = [F.when(full_or_ez, c) for s in SECTIONS for c in section_columns(s)]
    section_cols = [c.alias(f.name) for c, f in zip(section_cols, [f for s in SECTIONS for f in s.fields])]
    return marked.select("object_id", "archive", "form", *header_columns(), *section_cols,
                         "rejected", "missing_sections", *keep)


def assembled_rows(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with the missing section names)."""
    rows = assemble(usable)
    ok = rows.where(~F.col("rejected")).drop("rejected", "missing_sections")
    bad = rows.where(F.col("rejected")).select("object_id", "archive", "form", "missing_sections")
    return ok, bad


def people(usable: DataFrame) -> DataFrame:
    """One row per Schedule J person of supported documents, 1-based order."""
    sup = usable.where("supported")
    exploded = sup.select("object_id", "archive", "d",
                          F.posexplode(F.col(f"d.IRS990ScheduleJ.{PERSON_GROUP}")).alias("pos", "p"))
    amounts = [to_amount(F.col(f"p.{leaf}")).alias(f"{stem}_{side}")
               for stem, org, rel in COMPENSATION for side, leaf in (("org", org), ("rel", rel))]
    return exploded.select(
        "object_id", "archive", "d",
        (F.col("pos") + 1).cast("int").alias("person_pos"),
        title_case(F.coalesce(F.col("p.PrsnNm"), F.col("p.BsnssNmLn1Txt"))).alias("person"),
        F.col("p.TtlTxt").alias("title"), *amounts)


# Queries over a folder of input tables --------------------------------------

def _usable(spark, base_dir):
    return usable_documents(read_table(spark, base_dir, "filing_docs"))


def filing_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _usable(spark, base_dir)
    return u.select("object_id", "archive", "version", "supported", *header_columns())


def filing_summary_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _usable(spark, base_dir).where(F.col("supported") & F.col("form").isin("990", "990EZ"))
    return u.select("object_id", "archive", "form", *section_columns(SUMMARY),
                    bad_fields(SUMMARY).alias("bad_fields"))


def filing_balance_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _usable(spark, base_dir).where(F.col("supported") & F.col("form").isin("990", "990EZ"))
    return u.select("object_id", "archive", "form", *section_columns(BALANCE),
                    bad_fields(BALANCE).alias("bad_fields"))


def _full_form(spark, base_dir):
    return _usable(spark, base_dir).where(F.col("supported") & (F.col("form") == "990"))


def filing_depreciation(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _full_form(spark, base_dir)
    raw = F.col("d.IRS990.part_ix.DprctnDpltn_TtlAmt")
    return u.select("object_id", "archive", to_amount(raw).alias("depreciation"), bad_amount(raw).alias("bad"))


def filing_governance(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _full_form(spark, base_dir)
    return u.select("object_id", "archive", *section_columns(GOVERNANCE),
                    F.col("d.IRS990.part_vi").isNotNull().alias("part_vi_present"))


def filing_audit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _full_form(spark, base_dir)
    return u.select("object_id", "archive", *section_columns(AUDIT))


def officer_compensation(spark: SparkSession, base_dir: str) -> DataFrame:
    return people(_usable(spark, base_dir)).select(
        "object_id", "archive", "person_pos", "person", "title", *COMPENSATION_COLUMNS)


def officer_compensation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supported document: its Schedule J people, and the sum of each amount (null if nobody has it)."""
    listed = _usable(spark, base_dir).where("supported").select("object_id", "archive", F.posexplode_outer(
        F.col(f"d.IRS990ScheduleJ.{PERSON_GROUP}")).alias("pos", "p"))
    sums = [F.sum(to_amount(F.col(f"p.{leaf}")).cast("decimal(28,0)")).cast("decimal(38,0)").alias(f"{stem}_{side}")
            for stem, org, rel in COMPENSATION for side, leaf in (("org", org), ("rel", rel))]
    return listed.groupBy("object_id", "archive").agg(F.count("pos").alias("people"), *sums)


def officer_compensation_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows widened with their document's header and balance sheet.
    Everything comes from the one parse; no join is needed."""
    u = _usable(spark, base_dir).select("*", F.posexplode(
        F.col(f"d.IRS990ScheduleJ.{PERSON_GROUP}")).alias("pos", "p")).where("supported")
    amounts = [to_amount(F.col(f"p.{leaf}")).alias(f"{stem}_{side}")
               for stem, org, rel in COMPENSATION for side, leaf in (("org", org), ("rel", rel))]
    balance = [F.when(F.col("form").isin("990", "990EZ"), c).alias(f.name)
               for c, f in zip(section_columns(BALANCE), BALANCE.fields)]
    return u.select(
        "object_id", "archive", (F.col("pos") + 1).cast("int").alias("person_pos"),
        title_case(F.coalesce(F.col("p.PrsnNm"), F.col("p.BsnssNmLn1Txt"))).alias("person"),
        F.col("p.TtlTxt").alias("title"), *amounts, *header_columns(), *balance)


def filing_section_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _usable(spark, base_dir).where(F.col("supported") & F.col("form").isin("990", "990EZ"))
    return with_rejection(u).select("object_id", "archive", "form", *FLAG_COLUMNS, "rejected")


def filing_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    ok, _ = assembled_rows(_usable(spark, base_dir))
    return ok


def malformed_filing_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return (parse_documents(read_table(spark, base_dir, "filing_docs"))
            .where(F.col("reason").isNotNull())
            .select("object_id", "archive", "member", "reason"))


def filing_index_from_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ein, name) per filing id from the document in the greatest archive;
    ``max_by`` is a partial aggregate, so copies are reduced map-side."""
    u = _usable(spark, base_dir).where("supported")
    h = "d.ReturnHeader990x.returnheader990x_part_i"
    packed = F.struct(F.col(f"{h}.ein").alias("ein"), F.col(f"{h}.BsnssNm_BsnssNmLn1Txt").alias("name"),
                      F.col("archive").alias("archive"))
    return (u.groupBy("object_id").agg(F.max_by(packed, F.col("archive")).alias("b"))
            .select("object_id", "b.ein", "b.name", "b.archive"))
