"""Canvass progress, universe sizes, turfs per precinct and voter-file jobs against plain Python versions."""

import datetime as dt
import itertools
import os
import re
from collections import Counter, defaultdict

import pytest

from doorknock.plans import canvass, lists, turfs, voters
from doorknock.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def day(text):
    """A date written YYYY-MM-DD, M/D/YYYY or M/D/YY, else None."""
    text = (text or "").strip()
    iso, us = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text), re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d\d)", text)
    if not (iso or us):
        return None
    y, m, d = map(int, iso.groups() if iso else (us[3], us[1], us[2]))
    if us and len(us[3]) == 2:
        y += 2000 if y <= 68 else 1900
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def blank(text):
    text = (text or "").strip()
    return "" if text.lower() in ("nan", "none") else text


def voter_id(text):
    return re.sub(r"^(\d+)\.0*$", r"\1", (text or "").strip())


@pytest.fixture(params=FOLDERS)
def root(request, data_root):
    return os.path.join(data_root, request.param)


def lines_of(spark, root, sheet):
    found = read_table(spark, root, f"{sheet}_marks").selectExpr("*", "cast(to_date(uploaded_at) as string) as uploaded_day")
    return [r.asDict() for r in found.collect()]


def test_follow_up_universe_sizes(spark, root):
    people = canvass.voters_with_results(spark, root).select(
        "is_contacted", "is_not_home", "is_follow_up", "support_level", "household_key").collect()
    got = {tuple(r)[:4]: (r["voters"], r["households"]) for r in canvass.follow_up_universe_sizes(spark, root).collect()}
    levels = {r["value"] for r in voters.facet_values(spark, root).where("facet = 'support_level'").collect()}
    picks = {"All": (True, False), "Yes": (True,), "No": (False,), "Contacted": (True,), "Not Contacted": (False,)}
    choices = list(itertools.product(("All", "Contacted", "Not Contacted"), ("All", "Yes", "No"), ("All", "Yes", "No"), ("All", *levels)))
    assert got.keys() == set(choices)
    for c in choices:
        chosen = [p for p in people if p[0] in picks[c[0]] and p[1] in picks[c[1]] and p[2] in picks[c[2]]
                  and c[3].lower() in ("all", p[3].lower())]
        keys = [p["household_key"] for p in chosen]
        assert got[c] == (len(chosen), len(set(keys) - {None}) + keys.count(None)), c


def test_canvass_progress_by_day(spark, root):
    first = {}
    for sheet, fields in (("street", ("mark_f", "mark_a", "mark_u", "mark_nh", "yard_sign")), ("walk", ("contacted", "follow_up"))):
        for r in lines_of(spark, root, sheet):
            marked = any((r[f] or "").strip().upper() in ("X", "Y", "YES", "TRUE", "T", "1", "CHECK", "CHECKED") for f in fields)
            if marked or any(blank(r.get(f)) for f in ("notes", "result", "support_level")):
                when = day(r["canvass_date"]) or day(r["uploaded_day"])
                if when:
                    first[voter_id(r["pa_id_number"])] = min(when, first.get(voter_id(r["pa_id_number"]), when))
    first.pop("", None)
    size, new = Counter(), Counter()
    for r in voters.active_voters(spark, root).select("voter_id", "county").collect():
        size[r["county"]] += 1
        if r["voter_id"] in first:
            new[r["county"], first[r["voter_id"]]] += 1
    got = {(r["county"], r["day"]): tuple(r)[2:] for r in canvass.canvass_progress_by_day(spark, root).collect()}
    assert got.keys() == new.keys()
    for (county, when), n in new.items():
        total = sum(m for (c, d), m in new.items() if c == county and d <= when)
        assert got[county, when][:2] == (n, total) and got[county, when][2] == pytest.approx(100 * total / size[county])


def test_upload_outcomes(spark, root):
    known = {r[0] for r in voters.voters(spark, root).select("voter_id").collect()}
    want = defaultdict(Counter)
    for sheet in ("street", "walk"):
        lines = lines_of(spark, root, sheet)
        distinct = {(r["upload_id"], r["line_no"]): r for r in lines}
        latest = {}
        for key, r in distinct.items():
            who = voter_id(r["pa_id_number"])
            latest[who] = max(latest.get(who, ()), (r["uploaded_at"], *key))
        for key, r in distinct.items():
            who = voter_id(r["pa_id_number"])
            outcome = ("no_id" if not who else "unmatched" if who not in known
                       else "current" if latest[who][1:] == key else "superseded")
            want[sheet, key[0]].update(["lines", outcome])
        for r in lines:
            want[sheet, r["upload_id"]]["copies"] += 1
    got = {(r["sheet"], r["upload_id"]): r for r in canvass.upload_outcomes(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        n["copies"] -= n["lines"]
        assert all(got[key][c] == n[c] for c in ("lines", "copies", "no_id", "unmatched", "current", "superseded")), key


def test_turfs_per_precinct(spark, root):
    active = voters.active_voters(spark, root)
    rows = active.select("voter_id", "precinct", turfs.TF.door_key(active).alias("door")).collect()
    doors = defaultdict(set)
    for r in rows:
        doors[blank(r["precinct"]) or "(Blank)"].add(r["door"])
    number, turf = 0, {}
    for precinct in sorted(doors, key=str.encode):
        for i, door in enumerate(sorted(doors[precinct], key=str.encode)):
            number += i % 50 == 0
            turf[precinct, door] = f"Turf_{number:03d}"
    want = Counter((r["voter_id"], p := blank(r["precinct"]) or "(Blank)", turf[p, r["door"]]) for r in rows)
    assert Counter(map(tuple, turfs.turfs_by_doors_per_precinct(spark, root).collect())) == want


def test_second_pass_walk_sheets(spark, root):
    street = [r.asDict() for r in turfs.street_list(spark, root).collect()]
    result = ("f", "a", "u", "not_home", "yard_sign", "notes", "contacted", "result", "support_level", "follow_up", "walk_notes")
    passes = {"not_home": lambda r: r["not_home"] == "X" or r["result"].upper().replace(" ", "") in ("NOTHOME", "NH"),
              "follow_up": lambda r: r["follow_up"] == "X", "undecided": lambda r: r["support_level"].lower() == "undecided",
              "yard_sign": lambda r: r["yard_sign"] == "X", "never_contacted": lambda r: not any(r[f] for f in result)}
    want = set()
    for name, chosen in passes.items():
        groups = defaultdict(list)
        for r in sorted(filter(chosen, street), key=lambda r: (r["precinct"], r["seq"])):
            groups[r["precinct"], r["street_group"], r["address_line"]].append(r)
        precinct = None
        for key, members in groups.items():
            if key[0] != precinct:
                precinct, sheet, fill = key[0], 0, 0
            cost = 28 + 20 * len(members)
            sheet, fill = (sheet + 1, cost) if not fill or fill + cost > 436 else (sheet, fill + cost)
            want |= {(name, key[0], r["seq"], key[1], key[2], r["voter_id"], sheet) for r in members}
    assert set(map(tuple, turfs.second_pass_walk_sheets(spark, root).collect())) == want


def test_household_count_audit(spark, root):
    got = {r["precinct"]: r for r in turfs.household_count_audit(spark, root).collect()}
    known = {r["precinct"]: r for r in turfs.precinct_household_counts(spark, root).where("precinct != 'TOTAL'").collect()}
    assert {p: (r["individuals"], r["address"]) for p, r in got.items()} == {p: tuple(r)[1:] for p, r in known.items()}
    assert sum(r["individuals"] for r in got.values()) == voters.active_voters(spark, root).count()
    keys = defaultdict(lambda: defaultdict(set))
    for i, r in enumerate(voters.active_voters(spark, root).collect()):
        house, street, unit = (blank(r[c]) for c in ("house_number", "street_name", "apartment_number"))
        found = keys[blank(r["precinct"])]
        found["dashboard"].add(r["household_key"] or i)
        found["walk"].add((r["hh_id"] or "").strip() or f"{house}|{street}|{unit}")
        found["unit"].add(f"{house} Apt {unit}" if unit else house)
    assert all(got[p][n] == len(k) for p, found in keys.items() for n, k in found.items())
    # Without the precinct, mail keys are the rows of the household mail list.
    assert sum(r["mail"] for r in got.values()) >= lists.household_mail_list(spark, root).count()


def test_current_voter_file(spark, root):
    records = defaultdict(list)
    for r in voters.voter_shards(spark, root).collect():
        if voter_id(r["pa_id_number"]):
            records[voter_id(r["pa_id_number"])].append(r)

    def order(r):
        return (day(r["last_change_date"]) or dt.date.min, *((r[c] is not None, (r[c] or "").encode()) for c in voters.CURRENT_FIELDS))
    want = {i: (*(max(rs, key=order)[c] for c in voters.CURRENT_FIELDS), len(rs)) for i, rs in records.items()}
    assert {r[0]: tuple(r)[1:] for r in voters.current_voter_file(spark, root).collect()} == want


def test_records_meet_by_voter_before_whole_records_are_sorted(spark, sf001):
    newest = voters.newest_records(voters.voter_shards(spark, sf001), voters.CURRENT_FIELDS)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")
