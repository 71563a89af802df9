"""Universes of a voter, found for all universes at once, against testing each one."""

import pyarrow as pa
from pyspark.sql import functions as F

from doorknock.operators import universe as U
from doorknock.operators.membership import AcceptedValues, members, tallies
from doorknock.plans.voters import voters


def test_every_universe_is_found():
    wanted = {i: {"D"} if i % 3 else {"R", "D"} for i in range(0, 200, 2)}
    ages = {i: (float(i % 90), 90.0) for i in range(0, 200, 5)}
    rows = [("D", 50.0), ("R", 10.0), (None, None), ("O", 90.0)] * 1_500
    got = members([AcceptedValues(200, wanted), AcceptedValues(200, ages)], [pa.array(c) for c in zip(*rows)]).to_pylist()
    for (party, age), found in zip(rows[:4], got[-4:]):
        assert found == [i for i in range(200) if (i not in wanted or party in wanted[i])
                         and (i not in ages or age is not None and ages[i][0] <= age <= ages[i][1])]


def test_hundreds_of_universes_need_no_test_per_universe(spark, sf001):
    named = {f"from {i}": U.Universe(age=(i / 10, 99.0), new_reg_months=i % 5 * 12) for i in range(600)}
    v = voters(spark, sf001)
    found = U.universe_members(v, named)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 100
    got = {r["name"]: r["voters"] for r in U.count_universes(v, named).collect()}
    for name in ("from 0", "from 301", "from 599"):
        assert got[name] == U.select_universe(v, named[name]).agg(F.count("*")).first()[0]


def test_a_value_is_looked_up_once_for_all_batches(monkeypatch):
    looked_up = []
    bits = AcceptedValues.bits
    monkeypatch.setattr(AcceptedValues, "bits", lambda self, value: looked_up.append(value) or bits(self, value))
    ages = AcceptedValues(100, {i: (float(i), 90.0) for i in range(100)})
    batch = pa.array([20.0, 95.0, 20.0, None])
    first, second = members([ages], [batch]), members([ages], [batch])
    assert first.equals(second) and first.to_pylist() == [list(range(21)), [], list(range(21)), []]
    assert sorted(map(str, looked_up)) == ["20.0", "95.0", "None"]


def test_a_household_counts_once_across_batches():
    voters_of = lambda *rows: pa.RecordBatch.from_pylist(
        [{"sets": sets, "household_key": key, "party": party} for key, sets, party in rows],
        pa.schema({"sets": pa.list_(pa.int32()), "household_key": pa.string(), "party": pa.string()}))
    batches = [voters_of((None, [0], "D"), (None, [0, 2], "R"), ("a", [0, 1], "D")), voters_of(("a", [1, 2], "D")),
               voters_of(("a", [0, 2], None), ("b", [1], "D"), ("b", [1], "R"))]
    got = {(r["place"], r["section"], r["label"]): r["n"] for b in tallies(3, ["party"])(batches) for r in b.to_pylist()}
    assert {place: n for (place, section, _), n in got.items() if section == "household_key"} == {0: 3, 1: 2, 2: 2}
    assert {k[::2]: n for k, n in got.items() if k[1] == "party"} == {
        (0, "D"): 2, (0, "R"): 1, (0, None): 1, (1, "D"): 3, (1, "R"): 1, (2, "R"): 1, (2, "D"): 1, (2, None): 1}
