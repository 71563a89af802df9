"""Jobs that SQL cannot state simply, checked against plain Python versions."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from conftest import plain_proper_case
from doorknock.operators import canvass as C
from doorknock.plans import canvass, lists, turfs, voters


def sequential_pack(sizes, capacity):
    out, count, fill = [], 0, 0
    for x in sizes:
        if fill == 0 or fill + x > capacity:
            count, fill = count + 1, x
        else:
            fill += x
        out.append(count)
    return out


def test_approximate_counts_within_stated_error(spark, sf01):
    v = voters.active_voters(spark, sf01)
    exact = {(r["county"], r["precinct"]): r["h"] for r in v.groupBy("county", "precinct").agg(
        (F.count_distinct("household_key") + F.count_if(F.col("household_key").isNull())).alias("h")).collect()}
    for r in voters.approx_households_by_precinct(spark, sf01).collect():
        want = exact[(r["county"], r["precinct"])]
        slack = max(2, 0.05 * want) if want < 100 else 0.05 * want
        assert abs(r["households_est"] - want) <= slack
    ages = v.where(F.col("age_num").isNotNull()).select("county", "age_num").toPandas()
    for r in voters.approx_age_quantiles_by_county(spark, sf01).collect():
        values = sorted(ages[ages["county"].isna()]["age_num"] if r["county"] is None
                        else ages[ages["county"] == r["county"]]["age_num"])
        assert r["n"] == len(values)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = values[max(0, min(len(values) - 1, int((q - 0.01) * len(values))))]
            hi = values[max(0, min(len(values) - 1, int((q + 0.01) * len(values)) + 1))]
            assert lo <= got <= hi


def test_turfs_by_voters_is_sequential_packing(spark, sf01):
    got = turfs.turfs_by_voters(spark, sf01).toPandas()
    doors = turfs.TF.turfs_by_voters(voters.active_voters(spark, sf01), 100) \
        .select("_door", "turf_id").toPandas()
    sizes = doors.groupby("_door").size().sort_index(key=lambda s: s.map(lambda x: x.encode("utf-8")))
    want = sequential_pack(list(sizes.values), 100)
    by_door = doors.drop_duplicates("_door").set_index("_door")["turf_id"]
    assert [by_door[d] for d in sizes.index] == [f"Turf_{n:03d}" for n in want]
    assert len(got) == voters.active_voters(spark, sf01).count()


def test_walk_sheets_are_sequential_packing_per_precinct(spark, sf01):
    sheets = turfs.walk_sheet_pages(spark, sf01).toPandas()
    groups = turfs.address_groups(spark, sf01).toPandas()
    merged = groups.merge(sheets, on=["precinct", "street", "address"])
    assert len(merged) == len(groups) == len(sheets)
    for _, g in merged.groupby("precinct"):
        g = g.sort_values("first_seq")
        want = sequential_pack([28 + 20 * n for n in g["voters"]], 436)
        assert list(g["sheet"]) == want


def test_street_list_seq_is_a_walk_order(spark, sf01):
    s = turfs.street_list(spark, sf01).toPandas()
    for _, g in s.groupby("precinct"):
        assert sorted(g["seq"]) == list(range(1, len(g) + 1))
        ordered = g.sort_values("seq")
        keys = list(zip(ordered["street_group"].map(lambda x: x.encode()), ordered["full_name"]))
        streets = [k[0] for k in keys]
        assert streets == sorted(streets)


def test_tracking_sheet_reads_back_as_results(spark, sf01):
    sheet = turfs.street_tracking_table(spark, sf01)
    lines = sheet.select(F.col("voter_id").alias("pa_id_number"), F.col("f").alias("mark_f"),
                         F.col("a").alias("mark_a"), F.col("u").alias("mark_u"),
                         F.col("not_home").alias("mark_nh"), "yard_sign", "notes",
                         F.lit(1).alias("upload_id"), F.col("seq").cast("bigint").alias("line_no"),
                         F.current_timestamp().alias("uploaded_at"))
    back = C.latest_street_results(lines).drop("uploaded_at")
    want = canvass.join_street_results(spark, sf01).dropDuplicates(["voter_id"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in want.collect())


def test_saved_universes_match_direct_filtering(spark, sf01):
    v = voters.voters(spark, sf01).select(
        "status", "county", "precinct", "usc", "party_group", "gender_group", "age_range_label", "age_num",
        "mail_score", "mail_application", "mail_ballot", "mail_permanent", "registered_at", "has_email",
        "has_landline", "has_mobile", "v4a", "v4g", "v4p").toPandas()
    v = v[v["status"] == "A"]

    def count_of(vals):
        return pd.to_numeric(vals.astype("string").str.strip(), errors="coerce").round().fillna(0)

    got = {r["name"]: r["voters"] for r in voters.saved_universe_counts(spark, sf01).collect()}
    for row in spark.read.parquet(os.path.join(sf01, "saved_universes.parquet")).collect():
        f = json.loads(row["filters"])
        m = pd.Series(True, index=v.index)

        def picked(key):
            val = f.get(key)
            if not val or val in ("All", "Any"):
                return []
            flat = [x for item in val for x in (item if isinstance(item, list) else [item])]
            return [] if any(x in ("All", "Any") for x in flat) else flat
        for key, col in (("County", "county"), ("Precinct", "precinct"), ("party_pick", "party_group"),
                         ("gender_pick", "gender_group"), ("age_range_pick", "age_range_label"),
                         ("mib_applied_pick", "mail_application"), ("mib_ballot_pick", "mail_ballot"),
                         ("mb_perm_pick", "mail_permanent")):
            if picked(key):
                m &= v[col].isin(picked(key))
        if picked("USC"):
            m &= v["usc"].astype("string").str.strip().str.replace(r"\.0+$", "", regex=True).isin(picked("USC"))
        for key, col in (("age_slider", "age_num"), ("mb_score_slider", "mail_score")):
            if f.get(key) is not None:
                lo, hi = f[key]
                m &= v[col].between(lo, hi) & v[col].notna()
        if f.get("vote_history_range") is not None:
            col = {"General": "v4g", "Primary": "v4p"}.get(f.get("vote_history_type"), "v4a")
            lo, hi = f["vote_history_range"]
            m &= count_of(v[col]).between(lo, hi)
        if (f.get("new_reg_months") or 0) > 0:
            since = pd.Timestamp("2026-11-03") - pd.DateOffset(months=int(f["new_reg_months"]))
            m &= v["registered_at"] >= since
        for key, col in (("has_email", "has_email"), ("has_landline", "has_landline"), ("has_mobile", "has_mobile")):
            if str(f.get(key, "")).startswith("Has "):
                m &= v[col]
            elif str(f.get(key, "")).startswith("No "):
                m &= ~v[col]
        assert got[row["name"]] == int(m.sum()), row["name"]


def test_household_mail_list_matches_grouping(spark, sf01):
    names = lists.L.name_and_address_lines(voters.active_voters(spark, sf01)).toPandas()
    raw = voters.active_voters(spark, sf01).select("voter_id", "hh_id", "last_name", "mailing_zip").toPandas()
    zips = lists.clean_zip_codes(spark, sf01).toPandas().drop_duplicates("voter_id")
    got = lists.household_mail_list(spark, sf01).toPandas().set_index("household_key")
    m = names.copy()
    m["hh"] = raw["hh_id"].fillna("").str.strip()
    m["last"] = raw["last_name"].fillna("").str.strip()
    m["zip"] = m["voter_id"].map(zips.set_index("voter_id")["zip"])
    m["key"] = m["hh"].where(m["hh"] != "", m["address_line"] + "|" + m["zip"])
    assert set(got.index) == set(m["key"])
    for key, grp in list(m.groupby("key"))[:400]:
        grp = grp.sort_values(["full_name", "voter_id"])
        people = [n for n in grp["full_name"] if n]
        lasts = {x for x in grp["last"] if x}
        dedup = []
        for n in people:
            if n.lower() not in [d.lower() for d in dedup]:
                dedup.append(n)
        if not people:
            want = ""
        elif len(people) == 1:
            want = people[0]
        elif len(lasts) == 1:
            want = f"{next(iter(lasts))} Household"
        elif len(dedup) == 2:
            want = f"{dedup[0]} and {dedup[1]}"
        elif len(dedup) == 3:
            want = f"{dedup[0]}, {dedup[1]} and {dedup[2]}"
        elif len(dedup) > 3:
            want = f"{dedup[0]}, {dedup[1]} and Family"
        else:
            want = "Current Resident"
        expected = plain_proper_case(want)
        assert got.loc[key, "name"] == expected, key


def test_title_case_places_matches_plain_rule(spark, sf01):
    from doorknock.operators.lists import PLACE_WORDS, title_case_place

    def rule(value):
        if value is None or value.strip().lower() in ("nan", "none"):
            return ""
        return " ".join(PLACE_WORDS.get(w.upper(), w[:1].upper() + w[1:].lower())
                        for w in value.strip().replace("_", " ").split())

    raw = spark.read.parquet(os.path.join(sf01, "voter_rows.parquet"))
    vals = None
    for c in ("municipality", "precinct", "street_name"):
        d = raw.select(F.col(c).alias("x")).distinct()
        vals = d if vals is None else vals.unionByName(d)
    # Made-up place names with underscores, fixed words and odd spacing.
    made_up = spark.createDataFrame([(x,) for x in ["NORTH_WARD usc 3", " ne  GOP hq ", "iv_pa_rd", "nan"]],
                                    "x string")
    for r in vals.unionByName(made_up).distinct().select("x", title_case_place(F.col("x")).alias("t")).collect():
        assert r["t"] == rule(r["x"]), r["x"]


def test_facet_values_match_direct_listing(spark, sf01):
    v = voters.active_voters(spark, sf01).toPandas()
    walk = canvass.walk_results(spark, sf01).toPandas()
    got = {}
    for r in voters.facet_values(spark, sf01).collect():
        got.setdefault(r["facet"], []).append((r["position"], r["value"]))
    got = {k: [val for _, val in sorted(vs)] for k, vs in got.items()}

    def district(x):
        s = "" if x is None else str(x).strip()
        s = "" if s.lower() in ("nan", "none", "null") else s
        if s.replace(".", "", 1).isdigit() and s.split(".")[-1].strip("0") == "" and "." in s:
            s = s.split(".")[0]
        return str(int(s)) if s.isdigit() else s

    def numbers_first(values, key):
        return sorted(values, key=lambda x: (0, key(x), x.encode()) if key(x) is not None else (1, 0, x.encode()))

    def number(x):
        try:
            return float(x)
        except ValueError:
            return None

    for label, col in (("County", "county"), ("Municipality", "municipality"), ("Precinct", "precinct"),
                       ("School District", "school_district"), ("HH-Party", "hh_party"),
                       ("CalculatedParty", "calculated_party")):
        want = sorted({x for x in v[col].dropna() if str(x).strip()}, key=lambda x: x.encode())
        assert got.get(label, []) == want, label
    for label, col in (("USC", "usc"), ("STS", "sts"), ("STH", "sth")):
        values = {district(x) for x in v[col]} - {""}
        assert got.get(label, []) == numbers_first(values, number), label
    for col in ("party_group", "gender_group", "mail_application", "mail_ballot", "mail_permanent"):
        assert got.get(col, []) == sorted({x for x in v[col] if x}, key=lambda x: x.encode()), col
    levels = sorted({x for x in walk["support_level"] if x}, key=lambda x: x.encode())
    assert got["support_level"] == (levels or ["Lean", "Oppose", "Strong", "Undecided"])


def test_street_list_pages_is_sequential_packing_with_headings(spark, sf01):
    pages = turfs.street_list_pages(spark, sf01).toPandas()
    groups = turfs.address_groups(spark, sf01).toPandas()
    merged = groups.merge(pages, on=["precinct", "street", "address"])
    assert len(merged) == len(groups) == len(pages)
    for _, g in merged.groupby("precinct"):
        g = g.sort_values("first_seq")
        sheet, fill, previous_street, want = 0, 0, None, []
        for street, n in zip(g["street"], g["voters"]):
            body = 14 + 14 * n
            cost = body + (14 if street != previous_street else 0)
            if fill == 0 or fill + cost > 458:
                sheet, fill = sheet + 1, body + 14
            else:
                fill += cost
            previous_street = street
            want.append(sheet)
        assert list(g["sheet"]) == want


def test_door_list_pages_is_sequential_packing_per_line(spark, sf01):
    pages = turfs.door_list_pages(spark, sf01).toPandas()
    doors = turfs.door_list(spark, sf01).toPandas()
    merged = doors.merge(pages, on=["precinct", "seq"], suffixes=("", "_p"))
    assert len(merged) == len(doors) == len(pages)
    for _, g in merged.groupby("precinct"):
        g = g.sort_values("seq")
        sheet, fill, prev_street, prev_address, want = 0, 0, None, None, []
        for street, address in zip(g["street"], g["address"]):
            cost = 24 + (25 if (street, address) != (prev_street, prev_address) else 0) \
                + (29 if street != prev_street else 0)
            if fill == 0 or fill + cost > 415:
                sheet, fill = sheet + 1, 24 + 25 + 29
            else:
                fill += cost
            prev_street, prev_address = street, address
            want.append(sheet)
        assert list(g["sheet"]) == want


def test_walk_list_pages_is_sequential_packing(spark, sf01):
    pages = turfs.walk_list_pages(spark, sf01).toPandas()
    walk = turfs.walk_list(spark, sf01).toPandas()
    groups = (walk.groupby(["precinct", "street", "house_number", "unit"], dropna=False)
              .agg(first_seq=("seq", "min"), n=("seq", "size")).reset_index())
    assert len(groups) == len(pages)
    merged = groups.merge(pages, on=["precinct", "street", "house_number", "unit", "first_seq"])
    assert len(merged) == len(groups)
    for _, g in merged.groupby("precinct"):
        g = g.sort_values("first_seq")
        sheet, fill, prev, want = 0, 0, None, []
        for street, n in zip(g["street"], g["n"]):
            body = 23 + 17 * n
            cost = body + (24 if street != prev else 0)
            if fill == 0 or fill + cost > 446:
                sheet, fill = sheet + 1, body + 24
            else:
                fill += cost
            prev = street
            want.append(sheet)
        assert list(g["sheet"]) == want
