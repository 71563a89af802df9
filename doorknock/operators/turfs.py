"""Canvassing turfs and walking-order lists.

Doors are keyed by the trimmed household ID, falling back to the first
address line.  Turf and sheet numbers come from :mod:`doorknock.operators.ordering`,
so neither a global sort into one task nor a driver-side loop over voters is
ever needed.  Per-turf totals are aggregations joined back on the turf id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorknock.functions.contact import (address_line, best_phone_as_written, best_phone_from_digits,
                                         best_phone_strict_from_digits, clean_state, clean_street,
                                         clean_zip, full_name, phone_digits)
from doorknock.functions.text import (blank, collapse_spaces, col_or_null, id_rule, proper_case,
                                      slug, strip)
from doorknock.operators.canvass import RESULT_FIELDS, join_results, with_follow_up_flags
from doorknock.operators.lists import house_key, mail_household_key, title_case_place, unit_keys
from doorknock.operators.ordering import next_fit, rank_within

BLANK_GROUP = "(Blank)"

# Walk-sheet layout: units per sheet; an address costs base + per_voter * n.
WALK_SHEET_CAPACITY = 436
WALK_SHEET_ADDRESS_BASE = 28
WALK_SHEET_PER_VOTER = 20


def _c(df: DataFrame, name: str) -> Column:
    return col_or_null(name, df.columns)


def turf_label(number: Column) -> Column:
    """Turf_ plus the number, at least three digits (Turf_001, Turf_1000)."""
    return F.format_string("Turf_%03d", number)


def door_key(v: DataFrame) -> Column:
    hh = F.coalesce(strip(_c(v, "hh_id")), F.lit(""))
    return F.when(hh != "", hh).otherwise(
        address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number")))


def turfs_by_doors(v: DataFrame, target: int = 50) -> DataFrame:
    """Doors sorted by key, ``target`` doors per turf; adds turf_no and turf_id."""
    keyed = v.withColumn("_door", door_key(v))
    doors = keyed.select("_door").distinct()
    ranked = rank_within(doors, [], ["_door"], "_door_no")
    turfs = ranked.select("_door", (F.floor((F.col("_door_no") - 1) / target) + 1).cast("bigint").alias("turf_no"))
    return keyed.join(turfs, "_door").withColumn("turf_id", turf_label(F.col("turf_no")))


def turfs_by_doors_per_precinct(v: DataFrame, target: int = 50) -> DataFrame:
    """``target`` doors per turf, cut anew in each precinct; turfs are numbered through all precincts."""
    keyed = v.withColumn("_door", door_key(v)).withColumn("_area", area_group(v, "precinct"))
    ranked = rank_within(keyed.select("_area", "_door").distinct(), ["_area"], ["_area", "_door"], "_door_no")
    doors = ranked.withColumn("_part", F.floor((F.col("_door_no") - 1) / target))
    turfs = rank_within(doors.select("_area", "_part").distinct(), [], ["_area", "_part"], "turf_no")
    return (keyed.join(doors.join(turfs, ["_area", "_part"]).select("_area", "_door", "turf_no"), ["_area", "_door"])
            .withColumn("precinct", F.col("_area")).withColumn("turf_id", turf_label(F.col("turf_no"))))


def turfs_by_voters(v: DataFrame, target: int = 100) -> DataFrame:
    """Doors in key order packed next-fit into turfs of about ``target`` voters."""
    keyed = v.withColumn("_door", door_key(v))
    doors = keyed.groupBy("_door").agg(F.count("*").alias("_size"))
    packed = next_fit(doors, [], ["_door"], "_size", target, "turf_no")
    return (keyed.join(packed.select("_door", "turf_no"), "_door")
            .withColumn("turf_id", turf_label(F.col("turf_no"))))


def area_group(v: DataFrame, mode: str) -> Column:
    if mode == "precinct":
        p = blank(_c(v, "precinct"))
        return F.when(p != "", p).otherwise(F.lit(BLANK_GROUP))
    m, c = blank(_c(v, "municipality")), blank(_c(v, "county"))
    return F.when(m != "", m).when(c != "", c).otherwise(F.lit(BLANK_GROUP))


def turfs_by_area(v: DataFrame, modes=("precinct", "municipality")) -> DataFrame:
    """One turf per precinct, or per municipality falling back to county."""
    arr = F.array(*[F.struct(F.lit(m).alias("mode"),
                             F.concat(F.lit("Turf_"), slug(area_group(v, m))).alias("turf_id"))
                    for m in modes])
    return v.select("voter_id", F.inline(arr)).select("mode", "voter_id", "turf_id")


def turf_summary(turfed: DataFrame) -> DataFrame:
    """Per turf: voters, households and the first four areas it covers."""
    hh = F.coalesce(strip(F.col("hh_id")), F.lit("")) if "hh_id" in turfed.columns else F.lit("")

    def first_four(c):
        values = F.array_sort(F.collect_set(F.when(blank(_c(turfed, c)) != "", blank(_c(turfed, c)))))
        return F.array_join(F.slice(values, 1, 4), ", ")
    t = turfed.withColumn("_hh", hh)
    return t.groupBy("turf_id").agg(
        F.count("*").alias("voters"),
        (F.count_distinct(F.when(F.col("_hh") != "", F.col("_hh")))
         + F.count_if(F.col("_hh") == "")).cast("bigint").alias("households"),
        first_four("county").alias("counties"), first_four("municipality").alias("municipalities"),
        first_four("precinct").alias("precincts"))


def turf_totals(turfed: DataFrame) -> DataFrame:
    summary = turf_summary(turfed).select("turf_id", F.col("voters").alias("turf_voters"),
                                          F.col("households").alias("turf_households"))
    return turfed.join(summary, "turf_id").select("voter_id", "turf_id", "turf_voters", "turf_households")


def first_turfs(turfed: DataFrame, count: int = 5) -> DataFrame:
    """Voters of turfs numbered 1..count (by number); 0 keeps every turf."""
    kept = turfed if count <= 0 else turfed.where(F.col("turf_no") <= count)
    return kept.select("voter_id", "turf_id")


def turf_roster(turfed: DataFrame, label: str = "Week 1 Packet", volunteer: str = "",
                date: str = "2026-10-31") -> DataFrame:
    v = turfed
    return v.select(
        "turf_id", F.lit(label).alias("packet_label"), F.lit(volunteer).alias("volunteer_name"),
        F.lit(date).alias("packet_date"),
        proper_case(full_name(_c(v, "first_name"), _c(v, "middle_name"), _c(v, "last_name"),
                              _c(v, "name_suffix"))).alias("name"),
        _c(v, "pa_id_number").alias("voter_id"),
        clean_street(address_line(_c(v, "house_number"), _c(v, "street_name"),
                                  _c(v, "apartment_number"))).alias("address1"),
        proper_case(_c(v, "mailing_city")).alias("city"), clean_state(_c(v, "mailing_state")).alias("state"),
        clean_zip(_c(v, "mailing_zip")).alias("zip"), _c(v, "county").alias("county"),
        _c(v, "municipality").alias("municipality"), _c(v, "precinct").alias("precinct"),
        _c(v, "party").alias("party"), _c(v, "gender").alias("gender"), _c(v, "age").alias("age"),
        phone_digits(_c(v, "mobile")).alias("mobile"), phone_digits(_c(v, "landline")).alias("landline"))


def packet_name(turf_id: Column, prefix: str = "Packet") -> Column:
    """File-safe packet name: the slug of '<prefix> - <turf>'."""
    return slug(F.concat(F.lit(f"{prefix} - "), turf_id))


STREET_LIST_COLUMNS = ["precinct", "street_group", "address_line", "full_name", "phone", "party", "sex",
                       "age", "voter_id", *RESULT_FIELDS, "mb_perm", "seq"]


def unit_line(house: Column, apartment: Column) -> Column:
    """House number and, if there is one, the apartment, as the street list prints them."""
    unit, house = blank(apartment), blank(house)
    return clean_street(F.when(unit != "", F.concat(house, F.lit(" Apt "), unit)).otherwise(house))


def street_address(v: DataFrame) -> list[Column]:
    """The columns that place a voter on the street list: precinct, street and address line."""
    return [blank(_c(v, "precinct")).alias("precinct"), clean_street(_c(v, "street_name")).alias("street_group"),
            unit_line(_c(v, "house_number"), _c(v, "apartment_number")).alias("address_line")]


def street_list(joined: DataFrame) -> DataFrame:
    """The street list in walking order (``seq`` within precinct).

    ``joined`` holds active voters with both results tables attached."""
    v = joined
    present, prefix, number = unit_keys(_c(v, "apartment_number"))
    # Only what the order depends on is cleaned before the sort.  The rest is cleaned
    # behind it, so jobs that leave such a column out never compute it.
    raw = ["house_number", "apartment_number", "mobile", "landline", "primary_phone", "party", "gender", "age"]
    precinct, street, _ = street_address(v)
    base = v.select(
        precinct, street,
        proper_case(full_name(_c(v, "first_name"), _c(v, "middle_name"), _c(v, "last_name"),
                              _c(v, "name_suffix"))).alias("full_name"),
        id_rule(_c(v, "pa_id_number")).alias("voter_id"), *[_c(v, c).alias(f"_{c}") for c in raw],
        *[F.col(f) for f in RESULT_FIELDS], F.col("mail_permanent").alias("mb_perm"),
        house_key(_c(v, "house_number")).alias("_house"), present.alias("_up"),
        prefix.alias("_upre"), number.alias("_unum"))
    order = ["street_group", "_house", "_up", "_upre", "_unum", "full_name", "voter_id"]
    ranked = rank_within(base, ["precinct"], order, "seq")
    phones = [phone_digits(F.col(f"_{c}")) for c in ("mobile", "landline", "primary_phone")]
    return ranked.withColumns({
        "address_line": unit_line(F.col("_house_number"), F.col("_apartment_number")),
        "phone": best_phone_from_digits(*phones),
        "party": blank(F.col("_party")), "sex": blank(F.col("_gender")), "age": id_rule(F.col("_age")),
        "seq": F.col("seq").cast("int")}).select(*STREET_LIST_COLUMNS)


def address_groups(street: DataFrame) -> DataFrame:
    """One row per precinct, street and address, with its voters in seq order.

    The voter_id list is the output itself, so a group holds exactly the IDs
    it must return; sorting uses (seq, voter_id) structs only."""
    return (street.groupBy("precinct", F.col("street_group").alias("street"),
                           F.col("address_line").alias("address"))
            .agg(F.min("seq").alias("first_seq"), F.count("*").alias("voters"),
                 F.transform(F.array_sort(F.collect_list(F.struct("seq", "voter_id"))),
                             lambda s: s["voter_id"]).alias("voter_ids")))


def walk_sheet_pages(street: DataFrame, capacity: int = WALK_SHEET_CAPACITY,
                     base: int = WALK_SHEET_ADDRESS_BASE, per_voter: int = WALK_SHEET_PER_VOTER) -> DataFrame:
    """Pack each precinct's address groups, in walking order, onto sheets."""
    groups = (street.groupBy("precinct", F.col("street_group").alias("street"),
                             F.col("address_line").alias("address"))
              .agg(F.min("seq").alias("first_seq"), F.count("*").alias("n")))
    sized = groups.withColumn("_cost", F.lit(base) + F.lit(per_voter) * F.col("n"))
    packed = next_fit(sized, ["precinct"], ["first_seq", "street", "address"], "_cost", capacity, "sheet")
    return packed.select("precinct", "street", "address", F.col("sheet").cast("int").alias("sheet"))


def second_pass_walk_sheets(street: DataFrame, capacity: int = WALK_SHEET_CAPACITY,
                            base: int = WALK_SHEET_ADDRESS_BASE, per_voter: int = WALK_SHEET_PER_VOTER) -> DataFrame:
    """Walk sheets of the voters to visit again, paged on their own for each reason to return."""
    flagged = with_follow_up_flags(street)
    passes = {"not_home": F.col("is_not_home"), "follow_up": F.col("is_follow_up"), "undecided": F.col("is_undecided"),
              "yard_sign": F.col("is_yard_sign"), "never_contacted": ~F.col("is_contacted")}
    address = ["pass", "precinct", "street_group", "address_line"]
    chosen = (flagged.select("precinct", "seq", "street_group", "address_line", "voter_id", F.explode(F.array_compact(F.array(
        *(F.when(wanted, F.lit(name)) for name, wanted in passes.items())))).alias("pass")))
    groups = chosen.groupBy(*address).agg(F.min("seq").alias("first_seq"), F.count("*").alias("n"))
    sized = groups.withColumn("_cost", F.lit(base) + F.lit(per_voter) * F.col("n"))
    packed = next_fit(sized, ["pass", "precinct"], ["first_seq"], "_cost", capacity, "sheet")
    return chosen.join(packed.select(*address, "sheet"), address).select(
        "pass", "precinct", "seq", "street_group", "address_line", "voter_id", F.col("sheet").cast("int").alias("sheet"))


# Street-list layout: units per sheet, address cost base + per_voter * n, and
# a street heading printed where a street starts and again at the top of
# each new sheet the street continues on.
STREET_SHEET_CAPACITY = 458
STREET_SHEET_ADDRESS_BASE = 14
STREET_SHEET_PER_VOTER = 14
STREET_SHEET_HEADING = 14


def street_list_pages(street: DataFrame, capacity: int = STREET_SHEET_CAPACITY,
                      base: int = STREET_SHEET_ADDRESS_BASE, per_voter: int = STREET_SHEET_PER_VOTER,
                      heading: int = STREET_SHEET_HEADING) -> DataFrame:
    """Pack each precinct's street-list addresses, in walking order, onto
    printed sheets; a street's heading costs space where the street starts and
    on every new sheet it continues onto."""
    groups = (street.groupBy("precinct", F.col("street_group").alias("street"),
                             F.col("address_line").alias("address"))
              .agg(F.min("seq").alias("first_seq"), F.count("*").alias("n")))
    street_start = groups.groupBy("precinct", "street").agg(F.min("first_seq").alias("_street_first"))
    sized = (groups.join(street_start, ["precinct", "street"])
             .withColumn("_body", F.lit(base) + F.lit(per_voter) * F.col("n"))
             .withColumn("_cost", F.col("_body") + F.when(F.col("first_seq") == F.col("_street_first"),
                                                          F.lit(heading)).otherwise(F.lit(0)))
             .withColumn("_opening", F.col("_body") + F.lit(heading)))
    packed = next_fit(sized, ["precinct"], ["first_seq", "street", "address"], "_cost", capacity, "sheet",
                      start_size_col="_opening")
    return packed.select("precinct", "street", "address", F.col("sheet").cast("int").alias("sheet"))


# Walk-list layout: units per sheet, address cost base + per_voter * n, and a
# street heading where a street starts and on each new sheet it continues on.
WALK_LIST_CAPACITY = 446
WALK_LIST_ADDRESS_BASE = 23
WALK_LIST_PER_VOTER = 17
WALK_LIST_HEADING = 24


def walk_list_pages(walk: DataFrame, capacity: int = WALK_LIST_CAPACITY, base: int = WALK_LIST_ADDRESS_BASE,
                    per_voter: int = WALK_LIST_PER_VOTER, heading: int = WALK_LIST_HEADING) -> DataFrame:
    """Sheet number of every walk-list address (street, house number, unit)
    per precinct, in walking order; ``walk`` is the walk list."""
    groups = (walk.groupBy("precinct", "street", "house_number", "unit")
              .agg(F.min("seq").alias("first_seq"), F.count("*").alias("n")))
    street_start = groups.groupBy("precinct", "street").agg(F.min("first_seq").alias("_street_first"))
    sized = (groups.join(street_start, ["precinct", "street"])
             .withColumn("_body", F.lit(base) + F.lit(per_voter) * F.col("n"))
             .withColumn("_cost", F.col("_body") + F.when(F.col("first_seq") == F.col("_street_first"),
                                                          F.lit(heading)).otherwise(F.lit(0)))
             .withColumn("_opening", F.col("_body") + F.lit(heading)))
    packed = next_fit(sized, ["precinct"], ["first_seq"], "_cost", capacity, "sheet", start_size_col="_opening")
    return packed.select("precinct", "street", "house_number", "unit", "first_seq",
                         F.col("sheet").cast("int").alias("sheet"))


# Door-list layout: units per sheet, a line per voter, an address heading and
# a street heading; an address may run onto the next sheet, where both
# headings are printed again.
DOOR_SHEET_CAPACITY = 415
DOOR_SHEET_PER_VOTER = 24
DOOR_SHEET_ADDRESS = 25
DOOR_SHEET_STREET = 29


def door_list_pages(doors: DataFrame, capacity: int = DOOR_SHEET_CAPACITY, per_voter: int = DOOR_SHEET_PER_VOTER,
                    address_heading: int = DOOR_SHEET_ADDRESS, street_heading: int = DOOR_SHEET_STREET) -> DataFrame:
    """Sheet number of every door-list line, per precinct, in door order.

    ``doors`` is the door list.  A line costs its voter row plus the address
    heading if it opens an address and the street heading if it opens a
    street; a line that opens a new sheet carries both headings."""
    first_in_address = doors.groupBy("precinct", "street", "address").agg(F.min("seq").alias("_a0"))
    first_in_street = doors.groupBy("precinct", "street").agg(F.min("seq").alias("_s0"))
    sized = (doors.join(first_in_address, ["precinct", "street", "address"])
             .join(first_in_street, ["precinct", "street"])
             .withColumn("_cost", F.lit(per_voter)
                         + F.when(F.col("seq") == F.col("_a0"), F.lit(address_heading)).otherwise(F.lit(0))
                         + F.when(F.col("seq") == F.col("_s0"), F.lit(street_heading)).otherwise(F.lit(0)))
             .withColumn("_opening", F.lit(per_voter + address_heading + street_heading)))
    packed = next_fit(sized, ["precinct"], ["seq"], "_cost", capacity, "sheet", start_size_col="_opening")
    return packed.select("precinct", "voter_id", "seq", F.col("sheet").cast("int").alias("sheet"))


def precinct_household_counts(v: DataFrame) -> DataFrame:
    """Individuals and distinct address lines per precinct, plus a TOTAL row."""
    line = address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number"))
    per = (v.select(blank(_c(v, "precinct")).alias("precinct"), line.alias("_line"))
           .groupBy("precinct").agg(F.count("*").alias("individuals"),
                                    F.count_distinct("_line").cast("bigint").alias("households")))
    total = per.agg(F.lit("TOTAL").alias("precinct"),
                    F.coalesce(F.sum("individuals"), F.lit(0)).cast("bigint").alias("individuals"),
                    F.coalesce(F.sum("households"), F.lit(0)).cast("bigint").alias("households"))
    return per.unionByName(total)


def household_count_audit(v: DataFrame) -> DataFrame:
    """Households per precinct under each definition that some list or report uses."""
    hh = strip(F.coalesce(_c(v, "hh_id"), F.lit("")))
    house, street, unit = (blank(_c(v, c)) for c in ("house_number", "street_name", "apartment_number"))
    keys = {"mail": mail_household_key(v), "turf": door_key(v),
            "walk": F.when(hh != "", hh).otherwise(F.concat_ws("|", house, street, unit)),
            "address": address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number")),
            "unit": F.when(unit != "", F.concat(house, F.lit(" Apt "), unit)).otherwise(house)}
    rows = v.select(blank(_c(v, "precinct")).alias("precinct"), "household_key", *(k.alias(n) for n, k in keys.items()))
    return rows.groupBy("precinct").agg(
        F.count("*").alias("individuals"),
        (F.count_distinct("household_key") + F.count_if(F.col("household_key").isNull())).alias("dashboard"),
        *(F.count_distinct(n).alias(n) for n in keys))


def list_totals(v: DataFrame) -> DataFrame:
    """Individuals, households and the single county (or Multi-County) of a list."""
    hh = F.coalesce(strip(_c(v, "hh_id")), F.lit(""))
    line = address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number"))
    county = F.coalesce(strip(_c(v, "county")), F.lit(""))
    agg = v.agg(
        F.count("*").alias("individuals"),
        F.count_distinct(F.when(hh != "", hh)).alias("_ids"),
        F.count_distinct(F.when(line != "", line)).alias("_lines"),
        F.count_distinct(F.when(county != "", county)).alias("_counties"),
        F.min(F.when(county != "", county)).alias("_county"))
    households = (F.when(F.col("_ids") > 0, F.col("_ids"))
                  .when(F.col("_lines") > 0, F.col("_lines")).otherwise(F.col("individuals")))
    area = (F.when(F.col("_counties") == 1, F.col("_county"))
            .when(F.col("_counties") > 1, F.lit("Multi-County")).otherwise(F.lit("")))
    return agg.select("individuals", households.cast("bigint").alias("households"), area.alias("area"))


def door_list(v: DataFrame) -> DataFrame:
    """Door list: every record (no status filter) with the full address,
    one-letter sex and whole-number age, in door order within precinct:
    upper-cased street, house number (missing last), address, upper-cased name."""
    house_num = F.regexp_extract(blank(_c(v, "house_number")), r"(\d+)", 1).try_cast("bigint")
    name = full_name(_c(v, "first_name"), _c(v, "middle_name"), _c(v, "last_name"), _c(v, "name_suffix"))
    # As in the street list, what the order doesn't depend on is cleaned behind the sort.
    base = v.select(
        blank(_c(v, "precinct")).alias("precinct"),
        F.upper(collapse_spaces(_c(v, "street_name"))).alias("street"),
        house_num.alias("house_number"),
        address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number")).alias("address"),
        name.alias("_name"), "age_num", "voter_id", *(_c(v, c).alias(f"_{c}") for c in ("gender", "party", "mobile", "landline")))
    order = ["street", F.col("house_number").asc_nulls_last(), "address", F.upper("_name"), "voter_id"]
    ranked = rank_within(base, ["precinct"], order, "seq")
    phones = [phone_digits(F.col(f"_{c}")) for c in ("mobile", "landline")]
    return ranked.select(
        "precinct", "street", "house_number", "address", proper_case(F.col("_name")).alias("full_name"),
        F.upper(F.substring(blank(F.col("_gender")), 1, 1)).alias("sex"), F.floor("age_num").cast("bigint").alias("age"),
        blank(F.col("_party")).alias("party"), best_phone_strict_from_digits(*phones).alias("phone"),
        "voter_id", F.col("seq").cast("int").alias("seq"))


REPORT_COLUMNS = ["precinct", "line", "street", "address", "name", "voter_id", "phone", "party", "sex", "age", "yard_sign", "mb_perm"]


def door_report(v: DataFrame, street_results: DataFrame) -> DataFrame:
    """Door-to-door report: every record with its line within the precinct.

    Lines run by upper-cased street, house number (missing last), address and
    upper-cased name.  Values that the usual codes don't cover stay as written:
    phones of another length, ages in words, unknown permanent-mail flags."""
    name = full_name(_c(v, "first_name"), _c(v, "middle_name"), _c(v, "last_name"), _c(v, "name_suffix"))
    age = F.col("age_num")
    base = v.select(
        "voter_id", blank(_c(v, "precinct")).alias("precinct"), blank(_c(v, "street_name")).alias("street"),
        collapse_spaces(address_line(_c(v, "house_number"), _c(v, "street_name"), _c(v, "apartment_number"))).alias("address"),
        F.initcap(collapse_spaces(F.replace(name, F.lit("_"), F.lit(" ")))).alias("name"),
        best_phone_as_written(_c(v, "mobile"), _c(v, "landline")).alias("phone"),
        blank(_c(v, "party")).alias("party"), F.upper(F.substring(blank(_c(v, "gender")), 1, 1)).alias("sex"),
        F.coalesce(F.when(age < 0, F.ceil(age)).otherwise(F.floor(age)).cast("string"), blank(_c(v, "age"))).alias("age"),
        F.when(F.col("mail_permanent") != "", F.col("mail_permanent")).otherwise(blank(_c(v, "mb_perm"))).alias("mb_perm"),
        F.regexp_extract(blank(_c(v, "house_number")), r"(\d+)", 1).try_cast("decimal(38,0)").alias("_house"))
    base = join_results(base, street_results, ["yard_sign"])
    order = [F.upper("street"), F.col("_house").asc_nulls_last(), "address", F.upper("name"), "voter_id",
             "street", "name", *REPORT_COLUMNS[6:]]
    return rank_within(base, ["precinct"], order, "line").withColumn("line", F.col("line").cast("int")).select(*REPORT_COLUMNS)


def precinct_totals(report: DataFrame) -> DataFrame:
    """People and distinct addresses per precinct of a door report."""
    homes = report.groupBy("precinct", "address").agg(F.count("*").alias("n"))
    return homes.groupBy("precinct").agg(F.sum("n").alias("individuals"), F.count_if(F.col("address") != "").alias("addresses"))


def walk_list(v: DataFrame) -> DataFrame:
    """Walk list for active voters: place-name casing, strict phones, sorted
    by precinct, street, house number then its text, unit number then its
    text, and name."""
    house_num = F.coalesce(F.regexp_extract(blank(_c(v, "house_number")), r"(\d+)", 1).try_cast("bigint"),
                           F.lit(0).cast("bigint"))
    unit_num = F.coalesce(F.regexp_extract(blank(_c(v, "apartment_number")), r"(\d+)", 1).try_cast("bigint"),
                          F.lit(0).cast("bigint"))
    name = full_name(_c(v, "first_name"), _c(v, "middle_name"), _c(v, "last_name"), _c(v, "name_suffix"))
    d = v.select(
        "*", phone_digits(_c(v, "mobile")).alias("_m"), phone_digits(_c(v, "landline")).alias("_l"))
    precinct = title_case_place(_c(v, "precinct"))
    base = d.select(
        F.when(precinct != "", precinct).otherwise(F.lit(BLANK_GROUP)).alias("precinct"),
        title_case_place(_c(v, "street_name")).alias("street"),
        blank(_c(v, "house_number")).alias("house_number"),
        title_case_place(_c(v, "apartment_number")).alias("unit"),
        title_case_place(name).alias("full_name"),
        best_phone_strict_from_digits(F.col("_m"), F.col("_l")).alias("phone"),
        blank(_c(v, "party")).alias("party"), blank(_c(v, "gender")).alias("sex"),
        blank(_c(v, "age")).alias("age"), F.col("mail_permanent").alias("mb_perm"),
        F.col("voter_id"), house_num.alias("_house"), unit_num.alias("_unit"))
    order = ["street", "_house", "house_number", "_unit", "unit", "full_name", "voter_id"]
    ranked = rank_within(base, ["precinct"], order, "seq")
    return ranked.drop("_house", "_unit").withColumn("seq", F.col("seq").cast("int"))
