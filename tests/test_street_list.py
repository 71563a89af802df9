"""The street list's order and every column, held against a plain loop over the voters."""

import os
import re

import pytest

from conftest import plain_proper_case
from doorknock.functions.contact import STREET_TYPES
from doorknock.operators.canvass import RESULT_FIELDS
from doorknock.plans import canvass, turfs
from doorknock.plans.voters import active_voters

RAW = ["precinct", "street_name", "house_number", "apartment_number", "first_name", "middle_name", "last_name", "name_suffix",
       "mobile", "landline", "primary_phone", "party", "gender", "age", "pa_id_number", "mail_permanent"]


def text(value):
    value = (value or "").strip()
    return "" if value.lower() in ("nan", "none") else value


def identifier(value):
    return re.sub(r"^([0-9]+)\.0+$", r"\1", text(value))


def cased(value):
    return plain_proper_case(" ".join(text(value).split()))


def street(value):
    *rest, last = cased(value).split(" ")
    return " ".join([*rest, STREET_TYPES.get(re.sub("[^A-Za-z]", "", last).upper(), last)])


def phone(v):
    for field, mark in (("mobile", " (m)"), ("landline", " (l)"), ("primary_phone", "")):
        digits = re.sub("[^0-9]", "", identifier(v[field]))
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        if digits:
            return (f"({digits[:3]}) {digits[3:6]}-{digits[6:]}" if len(digits) == 10 else digits) + mark
    return ""


def line_and_place(v, results):
    """A voter's line without its number, and what it is sorted by."""
    house, unit = text(v["house_number"]), text(v["apartment_number"])
    name = cased(" ".join(filter(None, (text(v[f]) for f in ("first_name", "middle_name", "last_name", "name_suffix")))))
    voter = identifier(v["pa_id_number"])
    line = (text(v["precinct"]), street(v["street_name"]), street(f"{house} Apt {unit}" if unit else house), name, phone(v),
            text(v["party"]), text(v["gender"]), identifier(v["age"]), voter, *results, v["mail_permanent"])
    number = re.search("[0-9]+", house)
    letters, digits = re.match("([A-Za-z]*)([0-9]*)", unit.replace(" ", "")).groups()
    return line, (line[1], int(number[0]) if number else 0, unit != "", letters.upper(), int(digits or 0), name, voter)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_street_list(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = {}
    for table, fields in ((canvass.street_results, RESULT_FIELDS[:6]), (canvass.walk_results, RESULT_FIELDS[6:])):
        for r in table(spark, root).collect():
            found.setdefault(r["voter_id"], {}).update({f: r[f] for f in fields})
    people = {}
    for v in active_voters(spark, root).select("voter_id", *RAW).collect():
        marks = found.get(v["voter_id"], {})
        line, place = line_and_place(v, [marks.get(f, "") for f in RESULT_FIELDS])
        people.setdefault(line[0], []).append((place, line))
    got = {}
    for row in turfs.street_list(spark, root).collect():
        got.setdefault(row["precinct"], []).append((row["seq"], tuple(row)[:-1]))
    assert got.keys() == people.keys()
    for precinct, lines in got.items():
        lines.sort()
        assert [seq for seq, _ in lines] == list(range(1, len(lines) + 1))
        want = sorted(people[precinct])
        assert sorted(line for _, line in lines) == sorted(line for _, line in want)
        # Repeated records of a voter may stand in either order.
        assert [(line[1], line[3], line[8]) for _, line in lines] == [(line[1], line[3], line[8]) for _, line in want]


def test_filters_by_marks_format_no_phones(spark, sf01):
    plan = turfs.street_mark_filter(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "mobile" not in plan


def test_lists_are_sorted_without_what_the_order_ignores(spark, sf001, monkeypatch):
    """Phones are cleaned behind the sort of the door list, and sheets of a further pass never carry them."""
    from doorknock.operators import turfs as operators
    from doorknock.plans import turfs as plans

    seen, rank, keep = [], operators.rank_within, plans.cut_lineage
    monkeypatch.setattr(operators, "rank_within", lambda df, *rest: seen.append(df.columns) or rank(df, *rest))
    monkeypatch.setattr(plans, "cut_lineage", lambda df: seen.append(df.columns) or keep(df))
    assert "phone" in plans.door_list(spark, sf001).columns
    plans.second_pass_walk_sheets(spark, sf001)
    assert len(seen) == 3 and not any("phone" in columns for columns in seen)
