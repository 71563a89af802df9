"""Header resolution: the state's own column names to the names jobs use.

Voter files and result sheets arrive with headers such as ``PA ID Number``,
``VoterStatus`` or ``Not Home``.  Headers are compared by their letters and
digits alone, so case, spaces and punctuation don't matter, and known
alternative spellings map to one name.  When several headers map to the same
name, each row takes its first value that isn't blank, in the order in which
the headers are listed.  Unknown headers pass through in lower snake case.
This is a rename in the projection, so it costs nothing at run time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.functions.text import blank

# Voter-file field -> accepted headers (snake-cased), in order of preference.
VOTER_HEADERS = {
    "pa_id_number": ["pa_id_number", "pa_id", "statevoterid", "state_voter_id", "voter_id", "voterid"],
    "voter_status": ["voter_status", "voterstatus"],
    "first_name": ["first_name", "firstname"],
    "middle_name": ["middle_name", "middlename"],
    "last_name": ["last_name", "lastname"],
    "name_suffix": ["name_suffix", "namesuffix", "suffix"],
    "hh_id": ["hh_id"],
    "house_number": ["house_number", "housenumber", "street_number"],
    "street_name": ["street_name", "streetname", "street"],
    "apartment_number": ["apartment_number", "apartmentnumber", "unit", "apt"],
    "mailing_city": ["mailing_city", "mailingcity", "city", "mailcity"],
    "mailing_state": ["mailing_state", "mailingstate", "state", "mailstate"],
    "mailing_zip": ["mailing_zip", "mailingzip", "zip", "zipcode", "mailzip"],
    "school_district": ["school_district"],
    "hh_party": ["hh_party"],
    "calculated_party": ["calculated_party", "calculatedparty"],
    "gender": ["gender", "sex"],
    "age_range": ["age_range", "agerange"],
    "registration_date": ["registration_date", "registrationdate"],
    "last_change_date": ["last_change_date", "lastchangedate"],
    "last_vote": ["last_vote", "lastvote"],
    "email": ["email", "emailaddress", "email_address"],
    "mobile": ["mobile", "cell", "cellphone", "cell_phone"],
    "landline": ["landline", "phone", "homephone"],
    "primary_phone": ["primary_phone", "primaryphone"],
    "mib_applied": ["mib_applied"],
    "mib_ballot": ["mib_ballot"],
    "mb_perm": ["mb_perm", "mb_pern"],
    "mb_aprop_score": ["mb_aprop_score", "mmb_aprop_score"],
}

# Street-list result sheet field -> accepted headers.
STREET_SHEET_HEADERS = {
    "pa_id_number": VOTER_HEADERS["pa_id_number"],
    "mark_f": ["mark_f", "f"], "mark_a": ["mark_a", "a"], "mark_u": ["mark_u", "u"],
    "mark_nh": ["mark_nh", "nh", "not_home"],
    "yard_sign": ["yard_sign", "sign", "yard"],
    "notes": ["notes", "note", "comments", "comment"],
}

# Walk-sheet result field -> accepted headers.
WALK_SHEET_HEADERS = {
    "pa_id_number": VOTER_HEADERS["pa_id_number"],
    "contacted": ["contacted", "contact", "c"],
    "result": ["result", "outcome", "canvass_result"],
    "support_level": ["support_level", "support"],
    "follow_up": ["follow_up", "followup", "f"],
    "notes": ["notes", "note", "comments", "comment", "walk_notes"],
}


def snake(name: str) -> str:
    """Lower snake case: outer spaces dropped, runs of other characters as '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def header_key(name: str) -> str:
    """What two spellings of a header have in common: lower-case letters and digits."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def voter_fields(columns: list[str]) -> dict:
    """The voter-file fields with their accepted headers; any header that speaks of a birth date names ``dob``."""
    births = [c for c in columns if "birth" in c.lower() and "date" in c.lower()]
    return {**VOTER_HEADERS, "dob": ["dob", *sorted(births)]}


def resolve_headers(df: DataFrame, fields: dict) -> DataFrame:
    """Rename columns to field names; alternatives for one field are coalesced."""
    by_key: dict[str, list[str]] = {}
    for c in df.columns:
        by_key.setdefault(header_key(c), []).append(c)
    used, out = set(), []
    for field, accepted in fields.items():
        sources = [c for key in dict.fromkeys(map(header_key, accepted)) for c in by_key.get(key, []) if c not in used]
        if not sources:
            continue
        used.update(sources)
        cols = [F.col(f"`{c}`") for c in sources]
        if len(cols) > 1:
            # Mixed types across alternatives are compared as text.
            cols = [x.cast("string") for x in cols]
            cols = [F.when(blank(x) != "", x) for x in cols] + cols
        out.append(F.coalesce(*cols).alias(field))
        used.add(field)
    taken = {f for f in fields if f in used}
    for c in df.columns:
        if c not in used and snake(c) not in taken:
            out.append(F.col(f"`{c}`").alias(snake(c)))
            taken.add(snake(c))
    return df.select(*out)
