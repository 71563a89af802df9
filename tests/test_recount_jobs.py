"""Universe reports, list filter sizes, recovered result lines and release comparison against plain Python versions."""

import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from doorknock.operators.universe import select_universe
from doorknock.plans import canvass, turfs, voters
from doorknock.session import shared_dir, source_key
from doorknock.sources.tables import read_table
from tests.test_progress import day, lines_of, voter_id


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_universe_reports(spark, root):
    got = defaultdict(dict)
    for r in voters.saved_universe_reports(spark, root).collect():
        assert r["position"] not in got[r["name"], r["section"]]
        got[r["name"], r["section"]][r["position"]] = (r["label"], r["value"])
    band, order = voters.S.age_band(F.col("age_num"))
    everyone = voters.voters(spark, root).withColumns({"band": band, "rank": order})
    named = voters.saved_universes(spark, root)
    assert {name for name, _ in got} == set(named)
    for name, universe in list(named.items())[::6]:
        people = select_universe(everyone, universe).select(
            "household_key", "party_group", "gender_group", "band", "rank", "has_email", "has_landline", "has_mobile").collect()
        keys = [p["household_key"] for p in people]
        overview = [len(people), len(set(keys) - {None}) + keys.count(None), *(sum(p[c] for p in people) for c in ("has_email", "has_landline", "has_mobile"))]
        assert [got[name, "Overview"][i][1] for i in range(1, 6)] == overview
        for section, column in (("Party", "party_group"), ("Gender", "gender_group")):
            want = sorted(Counter(p[column] for p in people).items(), key=lambda x: (-x[1], x[0]))
            assert got[name, section] == dict(enumerate(want, 1))
        want = sorted(Counter((p["rank"], p["band"]) for p in people).items())
        assert got[name, "Age"] == {i: (label, n) for i, ((_, label), n) in enumerate(want, 1)}


def test_list_filter_sizes(spark, root):
    people = turfs.street_list(spark, root).collect()
    levels = {r["value"] for r in voters.facet_values(spark, root).where("facet = 'support_level' and value != 'All'").collect()}
    got = {tuple(r)[:9]: tuple(r)[9:] for r in turfs.list_filter_sizes(spark, root).collect()}
    marks = ("All", "Marked", "Unmarked")
    fits = lambda choice, marked: choice == "All" or marked == (choice == "Marked")
    assert len(got) == 3 ** 5 + 27 * (1 + len(levels))
    street = itertools.product(marks, repeat=5)
    for c in itertools.islice(street, 0, None, 7):
        kept = [p for p in people if all(fits(x, p[f] != "") for x, f in zip(c, ("f", "a", "u", "not_home", "yard_sign")))]
        assert got["street", *c, "All", "All", "All"] == (len(kept), len({tuple(p)[:3] for p in kept})), c
    for home, contacted, follow_up, level in itertools.product(marks, marks, marks, ("All", *levels)):
        kept = [p for p in people if fits(contacted, p["contacted"] != "") and fits(follow_up, p["follow_up"] != "")
                and fits(home, p["result"].upper().replace(" ", "") in ("NOTHOME", "NH")) and level.lower() in ("all", p["support_level"].lower())]
        assert got["walk", "All", "All", "All", home, "All", contacted, follow_up, level] == (len(kept), len({tuple(p)[:3] for p in kept}))


def test_recover_result_lines(spark, root):
    known = {r[0] for r in voters.voters(spark, root).select("voter_id").collect()}
    numbers = defaultdict(set)
    for i in known:
        if i.isdigit():
            numbers[i.lstrip("0")].add(i)
    want = set()
    for sheet in ("street", "walk"):
        lines, latest = {(r["upload_id"], r["line_no"]): r for r in lines_of(spark, root, sheet)}, {}
        own = {}
        for key, r in lines.items():
            typed = voter_id(r["pa_id_number"])
            fits = numbers[typed.lstrip("0")] if typed.isdigit() and typed not in known else ()
            own[key] = (next(iter(fits)), True) if len(fits) == 1 else (typed, False)
            latest[own[key][0]] = max(latest.get(own[key][0], ()), (r["uploaded_at"], *key))
        want |= {(sheet, *key, lines[key]["pa_id_number"], i, latest[i][1:] == key) for key, (i, found) in own.items() if found}
    got = canvass.recover_result_lines(spark, root).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
    table = spark.read.parquet(shared_dir(spark, "recovered_street_results", source_key(root)))
    effective = {r["voter_id"] for r in got if r["sheet"] == "street" and r["takes_effect"]}
    assert effective <= {r[0] for r in table.select("voter_id").collect()} and table.count() == table.select("voter_id").distinct().count()


def test_compare_releases(spark, root):
    rows = read_table(spark, root, "voter_rows")
    old, new = rows.where("coalesce(last_change_date, '') not like '%2026%'"), rows.where("coalesce(voter_status, '') != 'I'")

    def current(df):
        best = {}
        for r in df.select("pa_id_number", *voters.CURRENT_FIELDS).collect():
            order = (day(r["last_change_date"]) or day("1/1/1900"), *((r[c] is not None, (r[c] or "").encode()) for c in voters.CURRENT_FIELDS))
            i = voter_id(r["pa_id_number"])
            if i and (i not in best or order > best[i][0]):
                best[i] = order, r
        return {i: r for i, (_, r) in best.items()}
    a, b = current(old), current(new)
    want = {(i, "added", "", None, None) for i in b.keys() - a.keys()} | {(i, "removed", "", None, None) for i in a.keys() - b.keys()}
    plain = lambda x: (x or "").strip().upper()
    want |= {(i, "changed", c, a[i][c], b[i][c]) for i in a.keys() & b.keys() for c in voters.COMPARED_FIELDS if plain(a[i][c]) != plain(b[i][c])}
    got = voters.compare_releases(old, new).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and {r["change"] for r in got} >= {"added", "removed"}
