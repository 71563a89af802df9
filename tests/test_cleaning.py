"""Cleaning rules on small hand-built rows, odd values included.

All names, phone numbers, addresses and dates below are made up for the tests.
"""

from pyspark.sql import functions as F

from conftest import plain_proper_case
from doorknock.functions.contact import (address_line, best_phone_from_digits,
                                         best_phone_strict_from_digits, clean_state, clean_street,
                                         clean_zip, phone_digits)
from doorknock.functions.dates import format_us_date, parse_date
from doorknock.functions.text import blank, district_rule, id_rule, proper_case, slug, title_case_runs
from doorknock.operators.lists import household_addressee, unit_keys, voter_profile_columns


def one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_blank_rule(spark):
    assert one(spark, [" NaN ", "null", None, " None", "  a  "], blank) == ["", "null", "", "", "a"]


def test_identifier_and_district_rules(spark):
    assert one(spark, ["007.00", "-3.0", "12", " 5.0 "], id_rule) == ["007", "-3.0", "12", "5"]
    assert one(spark, ["007.00", "0", "null", "7.5", "10.0"], district_rule) == ["7", "0", "", "7.5", "10"]


def test_zip_codes(spark):
    got = one(spark, ["175201234", "17520.0", "1752012", "8540", "17520-1234", None], clean_zip)
    assert got == ["17520-1234", "17520", "17520", "8540", "17520-1234", ""]


def test_phone_digits_and_best_phone(spark):
    assert one(spark, ["+1 (717) 555-0123", "555-0100", "2925550123.0", "nan"], phone_digits) == \
        ["7175550123", "5550100", "2925550123", ""]
    df = spark.createDataFrame([("555-0100", "6105550101", "")], "m string, l string, p string")
    d = df.select(*[phone_digits(F.col(c)).alias(c) for c in "mlp"])
    row = d.select(best_phone_from_digits(F.col("m"), F.col("l"), F.col("p")),
                   best_phone_strict_from_digits(F.col("m"), F.col("l"))).first()
    assert tuple(row) == ("5550100 (m)", "(610) 555-0101 (l)")


def test_proper_case(spark):
    got = one(spark, ["o'neil-SMITH jr", "DIAZ-KIM", "MCKAY", "Jr.", "ann  q.  lee", "nan"], proper_case)
    assert got == ["O'Neil-smith JR", "Diaz-Kim", "Mckay", "Jr.", "Ann Q. Lee", ""]


def test_states(spark):
    assert one(spark, ["new jersey", "Penna", "pa", "P", "district of  columbia", None], clean_state) == \
        ["NJ", "PE", "PA", "P", "DC", ""]


def test_streets(spark):
    got = one(spark, ["N 2ND STREET", "oak  ave.", "12 MAIN STREET Apt 2B", "SUITE WAY", "MOUNT"], clean_street)
    assert got == ["N 2nd St", "Oak Ave", "12 Main Street Apt 2b", "Suite Way", "Mt"]


def test_address_line(spark):
    df = spark.createDataFrame([("12", "MAIN ST", "b 2"), (None, "ELM", None), ("", "", "4")],
                               "h string, s string, u string")
    got = [r[0] for r in df.select(address_line(F.col("h"), F.col("s"), F.col("u"))).collect()]
    assert got == ["12 MAIN ST Apt b 2", "ELM", "Apt 4"]


def test_dates(spark):
    got = one(spark, ["2024-02-29", "3/7/1999", "3/7/99", "3/7/68", "2/30/2020", "unknown", None], format_us_date)
    assert got == ["02/29/2024", "03/07/1999", "03/07/1999", "03/07/2068", "2/30/2020", "unknown", ""]
    assert one(spark, ["1/1/00"], parse_date)[0].year == 2000


def test_unit_sort_order(spark):
    df = spark.createDataFrame([(u,) for u in ["b 2", "10", "", "#4", "2"]], "u string")
    keyed = df.select("u", *[c.alias(n) for c, n in zip(unit_keys(F.col("u")), ["p", "x", "n"])])
    ordered = [r[0] for r in keyed.orderBy("p", "x", "n").collect()]
    assert ordered == ["", "#4", "2", "10", "b 2"]


def test_result_title_case_and_slug(spark):
    assert one(spark, ["NOT HOME ", "not-home", "spoke"], title_case_runs) == ["Not Home ", "Not-Home", "Spoke"]
    assert one(spark, ["Packet - Turf_001", "  ", "a/b"], slug) == ["Packet_-_Turf_001", "blank", "a_b"]


def test_household_addressee(spark):
    cases = [
        (["Ann Lee", "Bob Lee"], ["Lee", "Lee"], "Lee Household"),
        (["Ann Lee", "Bob Kim"], ["Lee", "Kim"], "Ann Lee and Bob Kim"),
        (["Ann LEE", "Ann Lee"], ["LEE", "Lee"], "Current Resident"),
        (["", "Ann Lee"], ["", "Lee"], "Ann Lee"),
        (["A X", "B Y", "C Z", "D W"], ["X", "Y", "Z", "W"], "A X, B Y and Family"),
    ]
    for names, lasts, want in cases:
        nonempty = [n for n in names if n]
        dedup = []
        for n in nonempty:
            if n.lower() not in [d.lower() for d in dedup]:
                dedup.append(n)
        dedup += [None] * 3
        last_set = {x for x in lasts if x}
        col = household_addressee(
            F.lit(len(nonempty)), F.lit(min(nonempty) if nonempty else None), F.lit(len(last_set)),
            F.lit(min(last_set) if last_set else None),
            F.lit(len([d for d in dedup if d])), F.lit(dedup[0]), F.lit(dedup[1]), F.lit(dedup[2]))
        assert spark.range(1).select(col).first()[0] == want


def test_proper_case_column_equals_plain_rule_on_real_values(spark, sf01):
    import os
    from doorknock.functions.text import collapse_spaces
    raw = spark.read.parquet(os.path.join(sf01, "voter_rows.parquet"))
    vals = None
    for c in ("first_name", "middle_name", "last_name", "name_suffix", "street_name", "mailing_city"):
        d = raw.select(F.col(c).alias("x")).distinct()
        vals = d if vals is None else vals.unionByName(d)
    # Made-up names covering apostrophes, hyphens, suffixes and initials.
    made_up = spark.createDataFrame([(x,) for x in ["o'neil-SMITH jr", "mary-jo o'brien IV", "iii", "v.",
                                                    "ann  q.  lee", "x'", "-a-", "a-b'c-d e-f", "jr sr ii"]], "x string")
    rows = vals.unionByName(made_up).distinct().select(
        proper_case(F.col("x")).alias("p"), collapse_spaces(F.col("x")).alias("c")).collect()
    assert all(r.p == plain_proper_case(r.c) for r in rows)


def test_profile_fields_read_their_columns_once(spark):
    """Steps that repeat their input multiply: a street line once trimmed its parts thousands of times."""
    fields = ["voter_id", "first_name", "last_name", "house_number", "street_name", "apartment_number", "mailing_city",
              "mailing_state", "mailing_zip", "registration_date", "mobile", "mail_application", "mail_ballot", "mail_permanent"]
    v = spark.createDataFrame([("x",) * len(fields)], ", ".join(f"{f} string" for f in fields))
    for name, column in voter_profile_columns(v).items():
        plan = v.select(column)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("trim(") <= 12, name


def test_dates_at_the_edges_of_each_form(spark):
    dates = {"1/2/68": "2068-01-02", "1/2/69": "1969-01-02", "12/31/1999": "1999-12-31", "2020-2-9": "2020-02-09",
             "2/30/2020": None, "0000-01-01": None, "1/2/0000": None, "0/2/2020": None, "2020-01-02 x": None, "1-2-2020": None,
             "1/2/203": None, " nan ": None, "": None, None: None}
    df = spark.createDataFrame([(k, v) for k, v in dates.items()], "raw string, want string")
    got = df.select("raw", "want", parse_date(F.col("raw")).cast("string").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]
