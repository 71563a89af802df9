"""Column expressions for ZIP codes, phone numbers, states and street lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorknock.functions.text import (blank, collapse_spaces, computed_once, digits_only, id_rule,
                                      join_nonempty, proper_case, strip)

# Postal codes of the 50 states and the District of Columbia, by full name.
STATE_CODES = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR", "CALIFORNIA": "CA",
    "COLORADO": "CO", "CONNECTICUT": "CT", "DELAWARE": "DE", "FLORIDA": "FL", "GEORGIA": "GA",
    "HAWAII": "HI", "IDAHO": "ID", "ILLINOIS": "IL", "INDIANA": "IN", "IOWA": "IA",
    "KANSAS": "KS", "KENTUCKY": "KY", "LOUISIANA": "LA", "MAINE": "ME", "MARYLAND": "MD",
    "MASSACHUSETTS": "MA", "MICHIGAN": "MI", "MINNESOTA": "MN", "MISSISSIPPI": "MS",
    "MISSOURI": "MO", "MONTANA": "MT", "NEBRASKA": "NE", "NEVADA": "NV",
    "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ", "NEW MEXICO": "NM", "NEW YORK": "NY",
    "NORTH CAROLINA": "NC", "NORTH DAKOTA": "ND", "OHIO": "OH", "OKLAHOMA": "OK",
    "OREGON": "OR", "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT", "VERMONT": "VT",
    "VIRGINIA": "VA", "WASHINGTON": "WA", "WEST VIRGINIA": "WV", "WISCONSIN": "WI",
    "WYOMING": "WY", "DISTRICT OF COLUMBIA": "DC",
}

# Street types abbreviated in the last word of a street line: spelled-out
# form or abbreviation (compared by letters, upper case) -> abbreviation shown.
STREET_TYPES = {
    "STREET": "St", "ST": "St", "ROAD": "Rd", "RD": "Rd", "AVENUE": "Ave", "AVE": "Ave",
    "DRIVE": "Dr", "DR": "Dr", "LANE": "Ln", "LN": "Ln", "COURT": "Ct", "CT": "Ct",
    "CIRCLE": "Cir", "CIR": "Cir", "BOULEVARD": "Blvd", "BLVD": "Blvd", "PLACE": "Pl",
    "PL": "Pl", "TERRACE": "Ter", "TER": "Ter", "PARKWAY": "Pkwy", "PKWY": "Pkwy",
    "HIGHWAY": "Hwy", "HWY": "Hwy", "MOUNT": "Mt", "MT": "Mt",
}


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def clean_zip(c: Column) -> Column:
    """ZIP: nine digits -> 12345-6789; five or more -> first five; fewer kept."""
    return computed_once(digits_only(id_rule(c)), lambda d: (
        F.when(F.length(d) == 9, F.concat(F.substring(d, 1, 5), F.lit("-"), F.substring(d, 6, 4)))
        .when(F.length(d) >= 5, F.substring(d, 1, 5))
        .otherwise(d)))


def phone_digits(c: Column) -> Column:
    """Digits of a phone number; eleven digits starting with 1 lose the 1."""
    return computed_once(digits_only(id_rule(c)), lambda d: (
        F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)))


def format_ten(d: Column) -> Column:
    """(AAA) BBB-CCCC for a ten-digit string (callers check the length)."""
    return F.concat(F.lit("("), F.substring(d, 1, 3), F.lit(") "), F.substring(d, 4, 3),
                    F.lit("-"), F.substring(d, 7, 4))


def phone_display(c: Column) -> Column:
    """Display form: formatted at exactly ten digits, else the blank-cleaned text."""
    return computed_once(phone_digits(c), lambda d: F.when(F.length(d) == 10, format_ten(d)).otherwise(blank(c)))


def best_phone_from_digits(m: Column, l: Column, p: Column) -> Column:
    """Mobile ' (m)', else landline ' (l)', else primary; formatted at ten digits.
    Takes the digit strings of :func:`phone_digits`."""
    def shown(d):
        return F.when(F.length(d) == 10, format_ten(d)).otherwise(d)
    return (F.when(m != "", F.concat(shown(m), F.lit(" (m)")))
            .when(l != "", F.concat(shown(l), F.lit(" (l)")))
            .otherwise(shown(p)))


def best_phone_strict_from_digits(m: Column, l: Column) -> Column:
    """First of mobile, landline with ten or more digits (last ten kept), formatted."""
    def last_ten(d):
        return F.when(F.length(d) >= 10, F.substring(d, -10, 10)).otherwise(F.lit(""))
    m, l = last_ten(m), last_ten(l)
    return (F.when(m != "", F.concat(format_ten(m), F.lit(" (m)")))
            .when(l != "", F.concat(format_ten(l), F.lit(" (l)")))
            .otherwise(F.lit("")))


def best_phone_as_written(mobile: Column, landline: Column) -> Column:
    """Mobile ' (m)', else landline ' (l)': formatted at ten digits, anything else as it was written."""
    def shown(c):
        d = phone_digits(c)
        return F.when(F.length(d) == 10, format_ten(d)).otherwise(id_rule(c))
    return (F.when(id_rule(mobile) != "", F.concat(shown(mobile), F.lit(" (m)")))
            .when(id_rule(landline) != "", F.concat(shown(landline), F.lit(" (l)")))
            .otherwise(F.lit("")))


def clean_state(c: Column) -> Column:
    """Two letters stay; a full state name gives its code; else the first two characters."""
    codes = _map_literal(STATE_CODES)
    return computed_once(F.upper(collapse_spaces(c)), lambda s: (
        F.when(s.rlike(r"^\p{L}{2}$"), s)
        .otherwise(F.coalesce(F.element_at(codes, s), F.substring(s, 1, 2)))))


def clean_street(c: Column) -> Column:
    """Proper case, then the last word abbreviated if it is a street type."""
    types = _map_literal(STREET_TYPES)

    def shortened(s: Column) -> Column:
        last = F.substring_index(s, " ", -1)
        abbr = F.element_at(types, F.upper(F.regexp_replace(last, r"[^A-Za-z]", "")))
        return F.concat(F.left(s, F.length(s) - F.length(last)), F.coalesce(abbr, last))

    return computed_once(proper_case(c), shortened)


def full_name(first: Column, middle: Column, last: Column, suffix: Column) -> Column:
    """Non-empty name parts (blank rule) joined by one space, case unchanged."""
    return join_nonempty(" ", blank(first), blank(middle), blank(last), blank(suffix))


def address_line(house: Column, street: Column, unit: Column) -> Column:
    """House number and street; then ' Apt ' and the unit when there is one."""
    base = join_nonempty(" ", blank(house), blank(street))
    apartment = F.regexp_replace(blank(unit), r"(?s)^(?=.)", " Apt ")
    return strip(F.concat(base, apartment))


def has_value(c: Column) -> Column:
    """Contact present: trimmed non-empty and not exactly None, NONE, nan or NAN."""
    t = strip(c)
    return F.coalesce((t != "") & ~t.isin("None", "NONE", "nan", "NAN"), F.lit(False))
