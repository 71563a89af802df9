"""Canonical voter fields derived from raw voter-file records.

Raw records keep the state's own columns (``voter_status``, ``party`` …).
:func:`with_canonical` adds the cleaned fields every filter, count and list
uses, and keeps the raw columns so that lists can still print them.  Columns
that a file lacks read as NULL, so the same code serves every shard layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorknock.functions.contact import has_value
from doorknock.functions.dates import parse_timestamp
from doorknock.functions.text import col_or_null, drop_zero_fraction, nullif_empty, strip, up

CANONICAL_COLUMNS = [
    "voter_id", "status", "party_group", "gender_group", "age_num", "registered_at",
    "has_email", "has_landline", "has_mobile", "mail_application", "mail_ballot",
    "mail_score", "mail_permanent", "household_key", "county",
]

# Raw columns the canonical fields are derived from.
RAW_INPUTS = ["pa_id_number", "voter_status", "party", "gender", "age", "registration_date",
              "email", "landline", "mobile", "mib_applied", "mib_ballot", "mb_aprop_score",
              "mb_perm", "hh_id", "county", "v4a", "age_range"]

# Yes / no spellings of flag columns such as the permanent mail list flag.
YES_WORDS = ("TRUE", "T", "YES", "Y", "1")
NO_WORDS = ("FALSE", "F", "NO", "N", "0")


def to_number(c: Column) -> Column:
    """Text read as a double; NULL when unreadable or NaN."""
    return F.nanvl(strip(c.cast("string")).try_cast("double"), F.lit(None).cast("double"))


def vote_count(c: Column) -> Column:
    """A vote count column as a whole number: rounded, blank or unreadable as 0."""
    return F.coalesce(F.round(to_number(c)).try_cast("bigint"), F.lit(0).cast("bigint"))


def yes_no(c: Column) -> Column:
    u = up(c)
    return F.when(u.isin(*YES_WORDS), F.lit("Y")).when(u.isin(*NO_WORDS), F.lit("N")).otherwise(F.lit(""))


def canonical_voter_id(c: Column) -> Column:
    """Voter ID: trimmed; an all-digit value loses a trailing dot and zeros."""
    return drop_zero_fraction(F.coalesce(strip(c), F.lit("")))


def with_canonical(raw: DataFrame) -> DataFrame:
    """Add the canonical fields to raw voter records (raw columns are kept)."""
    cols = raw.columns

    def c(name):
        return col_or_null(name, cols)

    party = up(c("party"))
    gender = up(c("gender"))
    score_text = F.regexp_replace(F.coalesce(c("mb_aprop_score").cast("string"), F.lit("")), r"[^0-9.\-]", "")
    derived = {
        "voter_id": canonical_voter_id(c("pa_id_number")),
        "status": up(c("voter_status")),
        "party_group": F.when(party.isin("D", "R"), party).otherwise(F.lit("O")),
        "gender_group": F.when(gender.isin("", "NONE", "NAN"), F.lit("U")).otherwise(gender),
        "age_num": to_number(c("age")),
        "registered_at": parse_timestamp(c("registration_date")),
        "has_email": has_value(c("email")),
        "has_landline": has_value(c("landline")),
        "has_mobile": has_value(c("mobile")),
        "mail_application": up(c("mib_applied")),
        "mail_ballot": up(c("mib_ballot")),
        "mail_score": F.nanvl(score_text.try_cast("double"), F.lit(None).cast("double")),
        "mail_permanent": yes_no(c("mb_perm")),
        "household_key": nullif_empty(strip(c("hh_id"))),
        "vote_history": up(c("v4a")),
        "age_range_label": nullif_empty(strip(c("age_range"))),
    }
    if "county" not in cols:
        derived["county"] = F.lit(None).cast("string")
    return raw.withColumns(derived)


def canonical_voters(raw: DataFrame) -> DataFrame:
    """One row per record with exactly the canonical columns."""
    return with_canonical(raw).select(*CANONICAL_COLUMNS)


def active(v: DataFrame) -> DataFrame:
    """Records whose status is A (active voters).

    A NULL raw status can never be active; saying so lets Parquet skip row
    groups through the pushed-down IS NOT NULL test."""
    if "voter_status" in v.columns:
        v = v.where(F.col("voter_status").isNotNull())
    return v.where(F.col("status") == "A")
