"""Filing extraction checked against a brute-force parse with xml.etree."""

import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from tabforge.plans import filing_docs as fd

HDR = "ReturnHeader990x/returnheader990x_part_i"


def title(s):
    if s is None:
        return None
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def amount(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    return int(s)


def yes_no(s):
    return {"true": "Yes", "1": "Yes", "false": "No", "0": "No"}.get(s)


def text(root, path):
    el = root.find(path)
    return None if el is None else (el.text or "")


def parsed_docs(base):
    docs = pd.read_parquet(f"{base}/filing_docs.parquet")
    out = []
    for r in docs.itertuples():
        reason, root = None, None
        if "/" in r.member or not r.member.endswith(".xml"):
            reason = "not_top_level_xml"
        else:
            try:
                root = ET.fromstring(r.xml.encode("utf-8"))
            except ET.ParseError:
                reason = "malformed_xml"
            else:
                if root.tag != "Return":
                    reason = "no_return"
        out.append((r, reason, root))
    return out


def form_of(root):
    if root.find("IRS990") is not None:
        return "990"
    if root.find("IRS990EZ") is not None:
        return "990EZ"
    return "other"


def supported(root):
    m = re.match(r"([0-9]{4})", root.get("returnVersion") or "")
    return bool(m) and int(m.group(1)) >= 2013


def header(root):
    tp = text(root, f"{HDR}/RtrnHdr_TxPrdEndDt")
    ty = text(root, f"{HDR}/RtrnHdr_TxYr")
    fy = None
    if tp is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", tp):
        try:
            pd.Timestamp(tp)
            fy = int(tp[:4])
        except ValueError:
            fy = None
    st = text(root, f"{HDR}/USAddrss_SttAbbrvtnCd")
    return (text(root, f"{HDR}/ein"), title(text(root, f"{HDR}/BsnssNm_BsnssNmLn1Txt")),
            text(root, f"{HDR}/BsnssNm_BsnssNmLn1Txt"), title(text(root, f"{HDR}/USAddrss_CtyNm")),
            st.upper() if st is not None else None,
            int(ty) if ty is not None and re.fullmatch(r"[0-9]+", ty) else None, fy)


def section_values(root, section, form):
    vals, bad = [], []
    for f in section.fields:
        leaf = f.full if form == "990" else f.ez
        part = section.full_part if form == "990" else section.ez_part
        prefix = "IRS990" if form == "990" else "IRS990EZ"
        raw = text(root, f"{prefix}/{part}/{leaf}") if (leaf and part) else None
        if section.kind == "amount":
            v = amount(raw)
            if raw is not None and v is None:
                bad.append(f.name)
        else:
            v = yes_no(raw)
        vals.append(v)
    return vals, bad


def spark_rows(df):
    return sorted(tuple(r) for r in df.collect())


def norm(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extraction_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    docs = parsed_docs(base)
    usable = [(r, root) for r, reason, root in docs if reason is None]

    want = [(r.object_id, r.archive, r.member, reason) for r, reason, _ in docs if reason]
    got = fd.malformed_filing_quarantine(spark, base).collect()
    assert norm([tuple(x) for x in got]) == norm(want)

    want = []
    for r, root in usable:
        sup = supported(root)
        want.append((r.object_id, r.archive, root.get("returnVersion"), sup,
                     *(header(root) if sup else (None,) * 7)))
    assert norm([tuple(x) for x in fd.filing_headers(spark, base).collect()]) == norm(want)

    for section, query in ((fd.SUMMARY, fd.filing_summary_amounts), (fd.BALANCE, fd.filing_balance_sheet)):
        want = []
        for r, root in usable:
            form = form_of(root)
            if supported(root) and form in ("990", "990EZ"):
                vals, bad = section_values(root, section, form)
                want.append((r.object_id, r.archive, form, *vals, bad))
        got = [tuple(x) for x in query(spark, base).collect()]
        assert norm(got) == norm(want), section.name

    full = [(r, root) for r, root in usable if supported(root) and form_of(root) == "990"]
    want = [(r.object_id, r.archive, *section_values(root, fd.GOVERNANCE, "990")[0],
             root.find("IRS990/part_vi") is not None) for r, root in full]
    assert norm([tuple(x) for x in fd.filing_governance(spark, base).collect()]) == norm(want)
    want = [(r.object_id, r.archive, *section_values(root, fd.AUDIT, "990")[0]) for r, root in full]
    assert norm([tuple(x) for x in fd.filing_audit_flags(spark, base).collect()]) == norm(want)
    want = []
    for r, root in full:
        raw = text(root, "IRS990/part_ix/DprctnDpltn_TtlAmt")
        want.append((r.object_id, r.archive, amount(raw), raw is not None and amount(raw) is None))
    assert norm([tuple(x) for x in fd.filing_depreciation(spark, base).collect()]) == norm(want)

    want = []
    for r, root in usable:
        if not supported(root):
            continue
        for pos, p in enumerate(root.findall(f"IRS990ScheduleJ/{fd.PERSON_GROUP}"), start=1):
            name = text(p, "PrsnNm")
            if name is None:
                name = text(p, "BsnssNmLn1Txt")
            amounts = [amount(text(p, leaf)) for _, org, rel in fd.COMPENSATION for leaf in (org, rel)]
            want.append((r.object_id, r.archive, pos, title(name), text(p, "TtlTxt"), *amounts))
    assert norm([tuple(x) for x in fd.officer_compensation(spark, base).collect()]) == norm(want)


def test_section_failures_and_assembly_laws(spark, sf001):
    fails = fd.filing_section_failures(spark, sf001)
    assembled = fd.filing_assembly(spark, sf001)
    rejected = {(r.object_id, r.archive) for r in fails.where("rejected").collect()}
    kept = {(r.object_id, r.archive) for r in assembled.collect()}
    headers = {(r.object_id, r.archive) for r in fd.filing_headers(spark, sf001).collect()}
    assert not (rejected & kept)
    assert kept | rejected == headers
    assert len(assembled.columns) == 40


def test_what_may_stand_around_the_root(spark):
    # Made-up documents for the test.
    doc = '<Return returnVersion="2020v1.0"><IRS990/></Return>'
    cases = {doc: None, "\ufeff" + doc: None, '<?xml version="1.0"?><?style x?><!DOCTYPE Return>\n' + doc: None,
             doc + "<!-- end -->\n": None, doc + "more": "malformed_xml", doc + doc: "malformed_xml",
             doc[:-5]: "malformed_xml", "<!-- x --><Other/>": "no_return"}
    rows = [(str(i), "a.zip", f"{i}_public.xml", xml) for i, xml in enumerate(cases)]
    docs = spark.createDataFrame(rows, "object_id string, archive string, member string, xml string")
    got = {int(r.object_id): r.reason for r in fd.parse_documents(docs).select("object_id", "reason").collect()}
    assert got == dict(enumerate(cases.values()))


def test_compensation_totals_reconcile_with_people(spark, sf001):
    from collections import defaultdict
    people = defaultdict(list)
    for r in fd.officer_compensation(spark, sf001).collect():
        people[r.object_id, r.archive].append(r)
    totals = fd.officer_compensation_totals(spark, sf001).collect()
    assert len(totals) == fd.filing_headers(spark, sf001).where("supported").count()
    assert any(r.people == 0 for r in totals) and sum(r.people for r in totals) == sum(map(len, people.values()))
    for r in totals:
        own = people[r.object_id, r.archive]
        for c in fd.COMPENSATION_COLUMNS:
            amounts = [p[c] for p in own if p[c] is not None]
            assert r[c] == (sum(amounts) if amounts else None)


def test_end_tags_in_comments_are_text(spark):
    from tabforge.plans import filing_docs as docs
    head = '<Return returnVersion="2021v4.0"><IRS990><part_i/></IRS990>'
    texts = [head + "<!-- </Return> --></Return>", head + "<x><![CDATA[</Return> y]]></x></Return>", head + "</Return><!-- </Return> -->", head + "</Return> z"]
    rows = spark.createDataFrame([(str(i), "efile_2021_01.zip", f"{i}_public.xml", t) for i, t in enumerate(texts)],
                                 "object_id string, archive string, member string, xml string")
    got = {r.object_id: r.reason for r in docs.parse_documents(rows).select("object_id", "reason").collect()}
    assert got == {"0": None, "1": None, "2": None, "3": "malformed_xml"}
