"""List filters and turf totals against the rows of the lists and turfs that they are made from."""

import os
import re
from collections import Counter

import pytest

from doorknock.plans import canvass, turfs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_filters_keep_the_marked_rows(spark, root):
    rows = turfs.street_list(spark, root).collect()
    marked = Counter((r["voter_id"], r["precinct"]) for r in rows if r["f"] and not r["not_home"])
    assert Counter((r["voter_id"], r["precinct"]) for r in turfs.street_mark_filter(spark, root).collect()) == marked
    at_home = lambda r: re.sub("[ -]", "", r["result"].lower()) not in ("nothome", "nh")
    met = Counter((r["voter_id"], r["precinct"], r["support_level"]) for r in rows
                  if r["contacted"] and at_home(r) and r["support_level"].strip().lower() in ("strong", "lean"))
    got = turfs.walk_result_filter(spark, root).collect()
    assert Counter((r["voter_id"], r["precinct"], r["support_level"]) for r in got) == met and met


def test_turf_totals_and_coverage(spark, root):
    turf_of = Counter(tuple(r) for r in turfs.turfs_by_doors(spark, root).select("voter_id", "turf_id").collect())
    summary = {r["turf_id"]: (r["voters"], r["households"]) for r in turfs.turf_summary(spark, root).collect()}
    totals = turfs.turf_totals(spark, root).collect()
    assert Counter((r["voter_id"], r["turf_id"]) for r in totals) == turf_of
    assert all((r["turf_voters"], r["turf_households"]) == summary[r["turf_id"]] for r in totals)
    contacted = {r["voter_id"] for r in canvass.voters_with_results(spark, root).where("is_contacted").select("voter_id").collect()}
    met = Counter()
    for (voter, turf), n in turf_of.items():
        met[turf] += n * (voter in contacted)
    for r in turfs.canvass_coverage_by_turf(spark, root).collect():
        voters = summary[r["turf_id"]][0]
        assert (r["voters"], r["contacted"]) == (voters, met[r["turf_id"]])
        assert r["contacted_pct"] == pytest.approx(100 * met[r["turf_id"]] / voters)
