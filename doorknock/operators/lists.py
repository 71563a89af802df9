"""Cleaned projections of voter records and the export lists built on them.

Every job here is a single ``select`` over the records (no shuffle), except
the household mail list, which groups members by household key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorknock.functions.contact import (address_line, best_phone_from_digits,
                                         best_phone_strict_from_digits, clean_state,
                                         clean_street, clean_zip, full_name, phone_digits,
                                         phone_display)
from doorknock.functions.dates import format_us_date
from doorknock.functions.text import (blank, capitalize, col_or_null, district_rule, id_rule,
                                      join_nonempty, proper_case, strip)
from doorknock.operators.summaries import ELECTIONS, election_columns

# Words kept in a fixed form by place-name title casing (walk lists).
PLACE_WORDS = {
    "GOP": "GOP", "MDJ": "MDJ", "USC": "USC", "STS": "STS", "STH": "STH", "PA": "PA",
    "RD": "Rd", "ST": "St", "AVE": "Ave", "BLVD": "Blvd", "DR": "Dr", "LN": "Ln", "PL": "Pl",
    "CT": "Ct", "CIR": "Cir", "PKWY": "Pkwy", "HWY": "Hwy", "APT": "Apt", "N": "N", "S": "S",
    "E": "E", "W": "W", "NE": "NE", "NW": "NW", "SE": "SE", "SW": "SW", "II": "II",
    "III": "III", "IV": "IV", "JR": "Jr", "SR": "Sr",
}

# Display labels of party groups and mail-ballot application codes.
PARTY_LABELS = {"R": "Republicans", "D": "Democrats", "O": "Others"}
APPLICATION_LABELS = {"APP": "Applied", "DEC": "Declined", "DNA": "None", "": "None"}


def _c(df: DataFrame, name: str) -> Column:
    return col_or_null(name, df.columns)


def _lookup(mapping: dict, key: Column) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*items), key)


def title_case_place(c: Column) -> Column:
    """Underscores to spaces, words re-joined by one space; set words keep a
    fixed form, any other word is capitalised."""
    text = F.regexp_replace(blank(c), "_", " ")
    words = F.filter(F.split(strip(text), r"\s+"), lambda w: w != "")

    def one(w):
        fixed = _lookup(PLACE_WORDS, F.upper(w))
        return F.coalesce(fixed, capitalize(w))
    return F.array_join(F.transform(words, one), " ")


def name_of(df: DataFrame) -> Column:
    return full_name(_c(df, "first_name"), _c(df, "middle_name"), _c(df, "last_name"),
                     _c(df, "name_suffix"))


def address_of(df: DataFrame) -> Column:
    return address_line(_c(df, "house_number"), _c(df, "street_name"), _c(df, "apartment_number"))


def clean_identifiers(v: DataFrame) -> DataFrame:
    return v.select(id_rule(_c(v, "pa_id_number")).alias("voter_id"),
                    id_rule(_c(v, "hh_id")).alias("household_id"),
                    district_rule(_c(v, "usc")).alias("usc"),
                    district_rule(_c(v, "sts")).alias("sts"),
                    district_rule(_c(v, "sth")).alias("sth"))


def clean_zip_codes(v: DataFrame) -> DataFrame:
    return v.select("voter_id", clean_zip(_c(v, "mailing_zip")).alias("zip"))


def clean_phone_numbers(v: DataFrame) -> DataFrame:
    m, l, p = _c(v, "mobile"), _c(v, "landline"), _c(v, "primary_phone")
    return v.select("voter_id", phone_digits(m).alias("mobile_digits"),
                    phone_digits(l).alias("landline_digits"), phone_digits(p).alias("primary_digits"),
                    phone_display(m).alias("mobile_display"), phone_display(l).alias("landline_display"))


def best_phones(v: DataFrame) -> DataFrame:
    # Digits are computed once in their own projection; formatting reads them.
    d = v.select("voter_id", phone_digits(_c(v, "mobile")).alias("_m"),
                 phone_digits(_c(v, "landline")).alias("_l"),
                 phone_digits(_c(v, "primary_phone")).alias("_p"))
    m, l, p = F.col("_m"), F.col("_l"), F.col("_p")
    return d.select("voter_id", best_phone_from_digits(m, l, p).alias("best_phone"),
                    best_phone_strict_from_digits(m, l).alias("best_phone_strict"))


def proper_case_names(v: DataFrame) -> DataFrame:
    return v.select("voter_id", proper_case(_c(v, "first_name")).alias("first_name"),
                    proper_case(_c(v, "middle_name")).alias("middle_name"),
                    proper_case(_c(v, "last_name")).alias("last_name"),
                    proper_case(_c(v, "name_suffix")).alias("suffix"),
                    proper_case(_c(v, "mailing_city")).alias("city"))


def clean_state_codes(v: DataFrame) -> DataFrame:
    return v.select("voter_id", clean_state(_c(v, "mailing_state")).alias("state"))


def clean_street_addresses(v: DataFrame) -> DataFrame:
    return v.select("voter_id", clean_street(_c(v, "street_name")).alias("street"))


def name_and_address_lines(v: DataFrame) -> DataFrame:
    return v.select("voter_id", name_of(v).alias("full_name"), address_of(v).alias("address_line"))


def clean_date_fields(v: DataFrame) -> DataFrame:
    return v.select("voter_id", format_us_date(_c(v, "dob")).alias("dob"),
                    format_us_date(_c(v, "registration_date")).alias("registration_date"),
                    format_us_date(_c(v, "last_vote")).alias("last_vote"),
                    format_us_date(_c(v, "last_change_date")).alias("last_change"))


def house_key(c: Column) -> Column:
    """First run of digits of a house number, else 0."""
    d = F.regexp_extract(blank(c), r"(\d+)", 1)
    return F.coalesce(d.try_cast("bigint"), F.lit(0).cast("bigint"))


def unit_keys(c: Column) -> tuple[Column, Column, Column]:
    """(present, leading letters upper-cased, following digits) of a unit."""
    s = F.regexp_replace(blank(c), " ", "")
    prefix = F.upper(F.regexp_extract(s, r"^([A-Za-z]*)", 1))
    number = F.regexp_extract(s, r"^[A-Za-z]*(\d*)", 1)
    number = F.coalesce(number.try_cast("bigint"), F.lit(0).cast("bigint"))
    present = s != ""
    return (present, F.when(present, prefix).otherwise(F.lit("")),
            F.when(present, number).otherwise(F.lit(0).cast("bigint")))


def address_sort_keys(v: DataFrame) -> DataFrame:
    present, prefix, number = unit_keys(_c(v, "apartment_number"))
    sth = blank(_c(v, "sth")).try_cast("bigint")
    return v.select("voter_id", house_key(_c(v, "house_number")).alias("house_key"),
                    present.alias("unit_present"), prefix.alias("unit_prefix"),
                    number.alias("unit_number"), sth.alias("sth_key"))


def decode_labels(v: DataFrame) -> DataFrame:
    app = F.col("mail_application")
    label = F.coalesce(_lookup(APPLICATION_LABELS, app), F.initcap(F.lower(app)))
    return v.select("voter_id", F.coalesce(_lookup(PARTY_LABELS, F.col("party_group")),
                                           F.col("party_group")).alias("party_label"),
                    label.alias("application_label"))


def title_case_places(v: DataFrame) -> DataFrame:
    return v.select("voter_id", title_case_place(_c(v, "municipality")).alias("municipality"),
                    title_case_place(_c(v, "precinct")).alias("precinct"),
                    title_case_place(_c(v, "street_name")).alias("street"))


def mail_address1(v: DataFrame) -> Column:
    """First address line cleaned as a street (proper case, last word abbreviated)."""
    return clean_street(address_of(v))


def line2(v: DataFrame) -> Column:
    """'City, ST 12345' from the non-empty parts."""
    city = proper_case(_c(v, "mailing_city"))
    city = F.regexp_replace(city, r"(?s)(?<=.)\z", ",")
    return join_nonempty(" ", city, clean_state(_c(v, "mailing_state")), clean_zip(_c(v, "mailing_zip")))


def voter_profile_columns(v: DataFrame) -> dict[str, Column]:
    """The display-profile fields of a voter record, by output name."""
    street = clean_street(join_nonempty(" ", blank(_c(v, "house_number")), blank(_c(v, "street_name"))))
    line1 = F.concat(street, F.regexp_replace(blank(_c(v, "apartment_number")), r"(?s)^(?=.)", " Apt "))
    return {
        "voter_id": F.col("voter_id"), "name": proper_case(name_of(v)), "line1": line1, "line2": line2(v),
        "dob": format_us_date(_c(v, "dob")),
        "registration": format_us_date(_c(v, "registration_date")),
        "last_vote": format_us_date(_c(v, "last_vote")),
        "last_change": format_us_date(_c(v, "last_change_date")),
        "party": blank(_c(v, "party")), "gender": blank(_c(v, "gender")), "age": blank(_c(v, "age")),
        "mobile": phone_display(_c(v, "mobile")), "landline": phone_display(_c(v, "landline")),
        "email": blank(_c(v, "email")), "mail_application": F.col("mail_application"),
        "mail_ballot": F.col("mail_ballot"), "mail_permanent": F.col("mail_permanent")}


def voter_profiles(v: DataFrame) -> DataFrame:
    return v.select(*[c.alias(n) for n, c in voter_profile_columns(v).items()])


def vote_history_long(v: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(e).alias("election"), p.alias("party"), m.alias("method"))
                    for e in ELECTIONS for p, m in [election_columns(v, e)]])
    return v.select("voter_id", F.inline(arr))


def mail_list(v: DataFrame) -> DataFrame:
    return v.select(proper_case(name_of(v)).alias("name"), mail_address1(v).alias("address1"),
                    proper_case(_c(v, "mailing_city")).alias("city"),
                    clean_state(_c(v, "mailing_state")).alias("state"),
                    clean_zip(_c(v, "mailing_zip")).alias("zip"))


def mail_household_key(v: DataFrame) -> Column:
    """Trimmed household ID, else the address line and ZIP code."""
    hh = strip(F.coalesce(_c(v, "hh_id"), F.lit("")))
    return F.when(hh != "", hh).otherwise(F.concat_ws("|", address_of(v), clean_zip(_c(v, "mailing_zip"))))


def household_addressee(n_names: Column, only_name: Column, n_last: Column, the_last: Column,
                        k: Column, a: Column, b: Column, c: Column) -> Column:
    """Addressee of a household, before casing; the first matching rule wins.

    ``a``, ``b``, ``c`` are the first three names after removing names that
    repeat ignoring case; ``k`` is how many such names there are."""
    return (F.when(n_names == 0, F.lit(""))
            .when(n_names == 1, only_name)
            .when(n_last == 1, F.concat(the_last, F.lit(" Household")))
            .when(k == 2, F.concat(a, F.lit(" and "), b))
            .when(k == 3, F.concat(a, F.lit(", "), b, F.lit(" and "), c))
            .when(k > 3, F.concat(a, F.lit(", "), b, F.lit(" and Family")))
            .otherwise(F.lit("Current Resident")))


def household_mail_list(v: DataFrame) -> DataFrame:
    """One mailing row per household key (trimmed hh_id, else address1|cleaned zip).

    Members are ordered by full name, then voter_id.  The addressee needs counts,
    minimums and the first few distinct names of a household.  Spark cuts the
    ranking of names to those few before the shuffle, so a key shared by a
    large share of the records -- such as the key of voters with no household
    ID and no address -- never gathers its members in one place."""
    members = v.select(
        "voter_id", name_of(v).alias("name"), strip(F.coalesce(_c(v, "last_name"), F.lit(""))).alias("last"),
        address_of(v).alias("address1"), blank(_c(v, "mailing_city")).alias("city"),
        blank(_c(v, "mailing_state")).alias("state"), clean_zip(_c(v, "mailing_zip")).alias("zip"),
        mail_household_key(v).alias("household_key"))
    named = F.col("name") != ""
    per_hh = members.groupBy("household_key").agg(
        F.count_if(named).alias("n_names"),
        F.min(F.when(named, F.col("name"))).alias("only_name"),
        F.count_distinct(F.when(F.col("last") != "", F.col("last"))).alias("n_last"),
        F.min(F.when(F.col("last") != "", F.col("last"))).alias("the_last"),
        F.min(F.struct("name", "voter_id", "address1", "city", "state", "zip")).alias("_first"))
    # One representative per name ignoring case: its first spelling in order.
    reps = (members.where(named).groupBy("household_key", F.lower("name").alias("_lower"))
            .agg(F.min(F.struct("name", "voter_id")).alias("rep"))
            .select("household_key", "rep"))
    # The wording depends on up to three names and on whether there is a fourth.
    place = F.row_number().over(Window.partitionBy("household_key").orderBy("rep"))
    top = (reps.withColumn("place", place).where("place <= 4").groupBy("household_key")
           .agg(F.count("*").alias("k"), *(F.max(F.when(F.col("place") == i, F.col("rep.name"))).alias(f"name_{i}")
                                           for i in (1, 2, 3))))
    joined = per_hh.join(top, "household_key", "left")
    addressee = household_addressee(
        F.col("n_names"), F.col("only_name"), F.col("n_last"), F.col("the_last"),
        F.coalesce(F.col("k"), F.lit(0)), F.col("name_1"), F.col("name_2"), F.col("name_3"))
    return joined.select(
        "household_key", proper_case(addressee).alias("name"),
        clean_street(F.col("_first")["address1"]).alias("address1"),
        proper_case(F.col("_first")["city"]).alias("city"),
        clean_state(F.col("_first")["state"]).alias("state"),
        clean_zip(F.col("_first")["zip"]).alias("zip"))


def texting_list(v: DataFrame) -> DataFrame:
    mobile = phone_digits(_c(v, "mobile"))
    return (v.select(name_of(v).alias("name"), "voter_id", mobile.alias("mobile"),
                     _c(v, "party").alias("party"), _c(v, "age").alias("age"),
                     _c(v, "county").alias("county"), _c(v, "precinct").alias("precinct"))
            .where(F.col("mobile") != ""))


def filtered_export(v: DataFrame) -> DataFrame:
    return v.select(
        "voter_id", proper_case(_c(v, "first_name")).alias("first_name"),
        proper_case(_c(v, "middle_name")).alias("middle_name"),
        proper_case(_c(v, "last_name")).alias("last_name"),
        proper_case(_c(v, "name_suffix")).alias("suffix"),
        clean_street(_c(v, "street_name")).alias("street"),
        proper_case(_c(v, "mailing_city")).alias("city"),
        clean_state(_c(v, "mailing_state")).alias("state"),
        clean_zip(_c(v, "mailing_zip")).alias("zip"),
        phone_digits(_c(v, "mobile")).alias("mobile"),
        phone_digits(_c(v, "landline")).alias("landline"),
        phone_digits(_c(v, "primary_phone")).alias("primary_phone"),
        _c(v, "county").alias("county"), _c(v, "precinct").alias("precinct"),
        _c(v, "party").alias("party"), _c(v, "age").alias("age"),
        "party_group", "gender_group", "age_num", "has_email", "has_mobile", "mail_permanent")


def voter_id_duplicates(raw: DataFrame, voter_id: Column) -> DataFrame:
    """IDs carried by two or more records, with the number of distinct versions.

    IDs held by several records are found first with a narrow count; only
    their records are then compared on every column (NULL equals NULL) to
    count versions.  Both steps are partial aggregations."""
    ids = raw.select(voter_id.alias("voter_id")).where(F.col("voter_id") != "")
    repeated = ids.groupBy("voter_id").agg(F.count("*").cast("bigint").alias("records")) \
        .where(F.col("records") >= 2)
    cols = raw.columns
    versions = (raw.withColumn("voter_id", voter_id).join(repeated.select("voter_id"), "voter_id", "left_semi")
                .groupBy("voter_id", *cols).agg(F.lit(1).alias("_one"))
                .groupBy("voter_id").agg(F.count("*").cast("bigint").alias("versions")))
    return repeated.join(versions, "voter_id")
