"""Jobs that join several loads, against plain versions built from the single loads."""

import pytest
from tabforge.plans import filing_index as fi
from tests.oracle import assert_same


def latest(rows):
    best = {}
    for r in rows:
        key = r.org_id, r.TAX_PERIOD
        if key not in best or r.RETURN_ID > best[key].RETURN_ID:
            best[key] = r
    return best


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unmatched_organizations(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(fi.unmatched_organizations(spark, base), base, fi.UNMATCHED_ORGANIZATIONS_SQL)
    matched = {r.org_id for r in fi.universe_filing_index(spark, base).collect()}
    missing = [r.org_id for r in fi.unmatched_organizations(spark, base).collect()]
    watched = fi.applied_org_ids(fi.read_table(spark, base, "applications")).join(
        fi.read_table(spark, base, "organizations").selectExpr("id org_id"), "org_id").count()
    assert not matched & set(missing) and len(matched) + len(missing) == watched
