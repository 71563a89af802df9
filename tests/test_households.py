"""Households from shared numbers and addresses, held against a search link by link."""

import os
import re

import pytest

from doorknock.operators import households
from doorknock.operators.households import unified_households
from doorknock.operators.canonical import with_canonical
from doorknock.operators.lists import clean_street_addresses
from doorknock.plans import voters

FIELDS = ["pa_id_number", "hh_id", "house_number", "street_name", "apartment_number", "mailing_city", "county"]


def plain_households(records):
    """``records``: (voter, household number, address parts with the street cleaned)."""
    def text(value):
        value = " ".join((value or "").split())
        return "" if value.lower() in ("nan", "none") else value

    homes = {}  # voter or key -> its group, one shared set per household
    for voter, number, (house, *rest) in records:
        if not voter:
            continue
        number, house = (re.sub(r"^(\d+)\.0+$", r"\1", text(x)) for x in (number, house))
        place = tuple(text(x).lower() for x in (house, *rest))
        keys = [("voter", voter)] + [("number", number)] * (number != "") + [place] * (place[0] != "" != place[1])
        group = set().union(*(homes.get(k, {k}) for k in keys))
        homes.update(dict.fromkeys(group, group))
    found = {}
    for key, group in homes.items():
        if key[0] == "voter" and len(key) == 2:
            people = [k[1] for k in group if k[0] == "voter" and len(k) == 2]
            found[key[1]] = (min(people), len(people))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_of_the_voter_file(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    v = voters.voters(spark, root)
    street = clean_street_addresses(v.withColumn("voter_id", v["street_name"])).distinct().collect()
    cleaned = {r[0]: r[1] for r in street}
    records = [(r["voter_id"], r["hh_id"], (r["house_number"], cleaned[r["street_name"]], r["apartment_number"], r["mailing_city"], r["county"]))
               for r in v.select("voter_id", *FIELDS).collect()]
    got = {r["voter_id"]: (r["household"], r["members"]) for r in voters.unified_households(spark, root).collect()}
    assert got == plain_households(records)


def test_chains_and_gaps(spark):
    """Made-up voters: a long chain of numbers and addresses in turn, loners, and equal addresses spelled differently."""
    chain = [(f"{i:03}", f"h{i // 2}", str((i + 1) // 2 + 1), "Elm Street", None, "York", "YORK") for i in range(60)]
    others = [("900", None, None, "Oak St", None, None, None), ("901", "nan", "", "Oak St", None, None, None),
              ("902", None, "7.0", "oak  street", " none", "York", None), ("903", "", "7", "OAK ST", "", "york ", ""),
              ("904", "z", None, None, None, None, None), ("904", "z", None, None, None, None, None), ("", "z", "7", "Oak St", "", "York", "")]
    v = with_canonical(spark.createDataFrame(chain + others, ", ".join(f"{f} string" for f in FIELDS)))
    got = {r["voter_id"]: (r["household"], r["members"]) for r in unified_households(v).collect()}
    assert got == {**{f"{i:03}": ("000", 60) for i in range(60)}, "900": ("900", 1), "901": ("901", 1),
                   "902": ("902", 2), "903": ("902", 2), "904": ("904", 1)}
    assert unified_households(v.limit(0)).count() == 0


def test_housemates_share_one_link(spark, monkeypatch):
    """Made-up voters: however many live together, the graph has one link for them, and one more for a voter who moved in."""
    rows = [(f"{i:03}", "h1", "7", "Oak St", None, "York", "YORK") for i in range(1, 300)] + [("000", "h2", *[None] * 5), ("000", "h1", *[None] * 5)]
    links, connected = [], households.connected
    monkeypatch.setattr(households, "connected", lambda edges: links.append(edges.count()) or connected(edges))
    v = with_canonical(spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS)))
    got = {(r["household"], r["members"]) for r in unified_households(v).collect()}
    assert got == {("000", 300)} and links[0] <= 3
