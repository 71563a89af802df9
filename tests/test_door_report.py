"""The door report against a plain version of its rules, and the files it writes."""

import glob
import os
import re

import pytest

from doorknock.plans import canvass, turfs
from doorknock.session import shared_dir, source_key

SPACES = re.compile(r"\s+")


def text(v):
    v = "" if v is None else str(v).strip()
    return "" if v.lower() in ("nan", "none") else v


def identifier(v):
    return re.sub(r"^(\d+)\.0+$", r"\1", text(v))


def phone(r):
    for field, mark in (("mobile", "m"), ("landline", "l")):
        if shown := identifier(r[field]):
            digits = re.sub("[^0-9]", "", shown)
            digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
            if len(digits) == 10:
                shown = f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"
            return f"{shown} ({mark})"
    return ""


def age(v):
    try:
        return str(int(float(text(v))))
    except ValueError:
        return text(v)


def plain_report(records, signs):
    lists = {}
    for r in records:
        address = " ".join(filter(None, (text(r["house_number"]), text(r["street_name"]))))
        if unit := text(r["apartment_number"]):
            address += f" Apt {unit}"
        name = " ".join(filter(None, (text(r[c]) for c in ("first_name", "middle_name", "last_name", "name_suffix"))))
        name = " ".join(w.capitalize() for w in name.replace("_", " ").split())
        flag = text(r["mb_perm"])
        flag = "Y" if flag.upper() in ("TRUE", "T", "YES", "Y", "1") else "N" if flag.upper() in ("FALSE", "F", "NO", "N", "0") else flag
        voter = re.sub(r"^(\d+)\.0+$", r"\1", r["pa_id_number"].strip())
        street, house = text(r["street_name"]), re.search(r"\d+", text(r["house_number"]))
        row = (street, SPACES.sub(" ", address).strip(), name, voter, phone(r), text(r["party"]), text(r["gender"])[:1].upper(),
               age(r["age"]), signs.get(voter, ""), flag)
        key = (street.upper(), house is None, int(house[0]) if house else 0, row[1], name.upper(), voter, street, name, *row[4:])
        lists.setdefault(text(r["precinct"]), []).append((key, row))
    return {(p, i): row for p, rows in lists.items() for i, (_, row) in enumerate(sorted(rows), 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_report(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(turfs, "REPORT_FILE_LINES", 40)
    root = os.path.join(data_root, folder)
    got = {(r["precinct"], r["line"]): tuple(r)[2:] for r in turfs.door_report_export(spark, root).collect()}
    signs = {r["voter_id"]: r["yard_sign"] for r in canvass.street_results(spark, root).collect()}
    want = plain_report([r.asDict() for r in spark.read.parquet(f"{root}/voter_rows.parquet").collect()], signs)
    assert got == want

    out = shared_dir(spark, "door_report", source_key(root)).replace("file:", "")
    largest = max((p for p, _ in want if p), key=lambda p: sum(q == p for q, _ in want))
    lines = []
    for path in sorted(glob.glob(f"{out}/lists/list={largest}/*.csv")):
        lines += spark.read.option("header", "true").csv(path).collect()
    n = sum(p == largest for p, _ in want)
    assert [int(r["line"]) for r in lines] == list(range(1, n + 1)) and {r["F"] for r in lines} == {None}
    summary = {r["precinct"]: (int(r["individuals"]), int(r["addresses"])) for r in
               spark.read.option("header", "true").csv(f"{out}/summary").collect()}
    assert summary[largest] == (n, len({row[1] for (p, _), row in want.items() if p == largest} - {""}))
