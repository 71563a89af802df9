"""Overlap and contact lists of universes against selecting each universe by itself."""

import json
import os
from collections import Counter
from itertools import combinations

import pytest

from doorknock.operators.universe import Universe, select_universe, universe_overlap
from doorknock.plans import canvass, voters
from doorknock.session import shared_dir, source_key

CHOICES = {
    "everyone": {}, "women": {"gender_pick": ["F"]}, "women 30-60": {"gender_pick": ["F"], "age_slider": [30, 60]},
    "to meet": {"contact_status": "Not Contacted", "party_pick": ["D"]}, "met": {"contact_status": "Contacted"},
    "again": {"global_nh": "Yes"}, "at home": {"global_nh": "No", "contact_status": "Contacted"},
    "call / text": {"global_follow_up": "Yes"}, "no call": {"global_follow_up": "No", "gender_pick": ["M"]},
    "sure": {"global_support_level": "Strong"}, "unsure": {"global_support_level": ["undecided", "Lean"], "global_nh": "No"},
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_equals_shared_records(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    named = voters.saved_universes(spark, root)
    v = canvass.cut_lineage(voters.voters(spark, root).selectExpr("*", "monotonically_increasing_id() as row"))
    members = {name: {r[0] for r in select_universe(v, u).select("row").collect()} for name, u in named.items()}
    want = {(a, b): (len(members[a] & members[b]), 100 * len(members[a] & members[b]) / min(len(members[a]), len(members[b])))
            for a, b in combinations(sorted(named), 2) if members[a] & members[b]}
    got = {(r["name_a"], r["name_b"]): (r["shared"], r["shared_pct"]) for r in voters.saved_universe_overlap(spark, root).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert {r["name"]: r["voters"] for r in voters.saved_universe_counts(spark, root).collect()} == {n: len(m) for n, m in members.items()}


def test_contact_lists_under_follow_up_filters(spark, sf001):
    named = {name: Universe.from_json(json.dumps(f)) for name, f in CHOICES.items()}
    lists = canvass.universe_contact_lists(spark, sf001, named)
    got = {name: Counter() for name in named}
    for r in lists.collect():
        got[r["name"]][tuple(r)[1:]] += 1
    for name, universe in named.items():
        assert got[name] == Counter(map(tuple, canvass.universe_contacts(spark, sf001, universe).collect())), name
    size = {name: sum(c.values()) for name, c in got.items()}
    assert size["met"] == sum(r["is_contacted"] for r in canvass.voters_with_results(spark, sf001).collect())
    assert size["everyone"] > size["women"] > size["women 30-60"] > 0 and size["again"] and size["sure"] and size["no call"]
    assert size["met"] == size["at home"] + size["again"]
    written = spark.read.option("header", "true").csv(shared_dir(spark, "universe_contacts", source_key(sf001)))
    assert written.where("list = 'call / text'").count() == size["call / text"]


def test_results_are_read_only_for_follow_up_filters(spark, sf001):
    reads = lambda name: any("marks" in f for f in canvass.universe_contacts(spark, sf001, Universe.from_filters(CHOICES[name])).inputFiles())
    assert reads("met") and reads("to meet") and not reads("women 30-60")


def test_pairs_of_universes_are_made_in_many_tasks(spark, sf001):
    named = {"women": Universe(gender=("F",)), "all": Universe(), "men": Universe(gender=("M",))}
    found = universe_overlap(voters.voters(spark, sf001), named)
    assert "RepartitionByExpression [sets" in found._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["name_a"], r["name_b"]): r["shared_pct"] for r in found.collect()}
    assert got == {("all", "men"): 100.0, ("all", "women"): 100.0}
