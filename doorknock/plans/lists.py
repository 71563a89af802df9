"""Jobs that clean voter records and build export lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorknock.operators import lists as L
from doorknock.operators.canonical import canonical_voter_id
from doorknock.plans.voters import active_voters, voters
from doorknock.sources.tables import voter_shards
from doorknock.functions.text import col_or_null


def clean_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_identifiers(voter_shards(spark, root))


def clean_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_zip_codes(voters(spark, root))


def clean_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_phone_numbers(voters(spark, root))


def best_phone(spark: SparkSession, root: str) -> DataFrame:
    return L.best_phones(voters(spark, root))


def proper_case_names(spark: SparkSession, root: str) -> DataFrame:
    return L.proper_case_names(voters(spark, root))


def clean_state_codes(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_state_codes(voters(spark, root))


def clean_street_addresses(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_street_addresses(voters(spark, root))


def name_and_address_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.name_and_address_lines(voters(spark, root))


def clean_date_fields(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_date_fields(voters(spark, root))


def address_sort_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.address_sort_keys(voters(spark, root))


def title_case_places(spark: SparkSession, root: str) -> DataFrame:
    return L.title_case_places(voters(spark, root))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.decode_labels(active_voters(spark, root))


def voter_profiles(spark: SparkSession, root: str) -> DataFrame:
    return L.voter_profiles(active_voters(spark, root))


def vote_history_long(spark: SparkSession, root: str) -> DataFrame:
    return L.vote_history_long(active_voters(spark, root))


def mail_list(spark: SparkSession, root: str) -> DataFrame:
    return L.mail_list(active_voters(spark, root))


def household_mail_list(spark: SparkSession, root: str) -> DataFrame:
    return L.household_mail_list(active_voters(spark, root))


def texting_list(spark: SparkSession, root: str) -> DataFrame:
    return L.texting_list(active_voters(spark, root))


def filtered_export(spark: SparkSession, root: str) -> DataFrame:
    return L.filtered_export(active_voters(spark, root))


def voter_id_duplicates(spark: SparkSession, root: str) -> DataFrame:
    raw = voter_shards(spark, root)
    return L.voter_id_duplicates(raw, canonical_voter_id(col_or_null("pa_id_number", raw.columns)))


# Reference SQL (DuckDB, over a view named voter_rows) used by the tests.
def _blank(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR lower(trim(cast({c} AS VARCHAR))) IN ('nan', 'none') THEN '' " \
           f"ELSE trim(cast({c} AS VARCHAR)) END"


def _id(c: str) -> str:
    return f"regexp_replace({_blank(c)}, '^(\\d+)\\.0+$', '\\1')"


def _district(c: str) -> str:
    v = f"CASE WHEN lower({_id(c)}) = 'null' THEN '' ELSE {_id(c)} END"
    return (f"CASE WHEN regexp_full_match({v}, '\\d+') THEN "
            f"CASE WHEN ltrim({v}, '0') = '' THEN '0' ELSE ltrim({v}, '0') END ELSE {v} END")


def _digits(c: str) -> str:
    d = f"regexp_replace({_id(c)}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END"


def _display(c: str) -> str:
    d = _digits(c)
    return (f"CASE WHEN length({d}) = 10 THEN '(' || substr({d}, 1, 3) || ') ' || substr({d}, 4, 3) || '-' || "
            f"substr({d}, 7, 4) ELSE {_blank(c)} END")


def _zip(c: str) -> str:
    d = f"regexp_replace({_id(c)}, '[^0-9]', '', 'g')"
    return (f"CASE WHEN length({d}) = 9 THEN substr({d}, 1, 5) || '-' || substr({d}, 6, 4) "
            f"WHEN length({d}) >= 5 THEN substr({d}, 1, 5) ELSE {d} END")


def _us_date(c: str) -> str:
    s = _blank(c)
    iso, us = "'^(\\d+)-(\\d+)-(\\d+)$'", "'^(\\d+)/(\\d+)/(\\d+)$'"

    def part(pattern, i):
        return f"cast(regexp_extract({s}, {pattern}, {i}) AS INTEGER)"
    text = (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
            f"THEN printf('%04d-%02d-%02d', {part(iso, 1)}, {part(iso, 2)}, {part(iso, 3)}) "
            f"WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN printf('%04d-%02d-%02d', {part(us, 3)}, {part(us, 1)}, {part(us, 2)}) "
            f"WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') "
            f"THEN printf('%04d-%02d-%02d', CASE WHEN {part(us, 3)} <= 68 THEN 2000 ELSE 1900 END + {part(us, 3)}, "
            f"{part(us, 1)}, {part(us, 2)}) END")
    parsed = f"try_strptime({text}, '%Y-%m-%d')"
    return f"coalesce(strftime({parsed}, '%m/%d/%Y'), {s})"


_VOTER_ID_SQL = "regexp_replace(trim(pa_id_number), '^(\\d+)\\.0+$', '\\1')"
_FULL_NAME_SQL = ("concat_ws(' ', nullif(" + _blank("first_name") + ", ''), nullif(" + _blank("middle_name")
                  + ", ''), nullif(" + _blank("last_name") + ", ''), nullif(" + _blank("name_suffix") + ", ''))")
_ADDRESS_SQL = (f"CASE WHEN {_blank('apartment_number')} <> '' THEN trim(concat_ws(' ', nullif({_blank('house_number')}, ''), "
                f"nullif({_blank('street_name')}, '')) || ' Apt ' || {_blank('apartment_number')}) "
                f"ELSE concat_ws(' ', nullif({_blank('house_number')}, ''), nullif({_blank('street_name')}, '')) END")
_ACTIVE_SQL = "upper(trim(coalesce(voter_status, ''))) = 'A'"

CLEAN_IDENTIFIERS_SQL = (f"SELECT {_id('pa_id_number')} AS voter_id, {_id('hh_id')} AS household_id, "
                         f"{_district('usc')} AS usc, {_district('sts')} AS sts, {_district('sth')} AS sth FROM voter_rows")

CLEAN_ZIP_CODES_SQL = f"SELECT {_VOTER_ID_SQL} AS voter_id, {_zip('mailing_zip')} AS zip FROM voter_rows"

CLEAN_PHONE_NUMBERS_SQL = (f"SELECT {_VOTER_ID_SQL} AS voter_id, {_digits('mobile')} AS mobile_digits, "
                           f"{_digits('landline')} AS landline_digits, {_digits('primary_phone')} AS primary_digits, "
                           f"{_display('mobile')} AS mobile_display, {_display('landline')} AS landline_display "
                           f"FROM voter_rows")

NAME_AND_ADDRESS_LINES_SQL = (f"SELECT {_VOTER_ID_SQL} AS voter_id, {_FULL_NAME_SQL} AS full_name, "
                              f"{_ADDRESS_SQL} AS address_line FROM voter_rows")

_UNIT = f"replace({_blank('apartment_number')}, ' ', '')"
ADDRESS_SORT_KEYS_SQL = (
    f"SELECT {_VOTER_ID_SQL} AS voter_id, "
    f"coalesce(try_cast(regexp_extract({_blank('house_number')}, '(\\d+)', 1) AS BIGINT), 0) AS house_key, "
    f"{_UNIT} <> '' AS unit_present, upper(regexp_extract({_UNIT}, '^([A-Za-z]*)', 1)) AS unit_prefix, "
    f"CASE WHEN {_UNIT} = '' THEN 0 ELSE coalesce(try_cast(regexp_extract({_UNIT}, '^[A-Za-z]*(\\d*)', 1) AS BIGINT), 0) END "
    f"AS unit_number, try_cast({_blank('sth')} AS BIGINT) AS sth_key FROM voter_rows")

CLEAN_DATE_FIELDS_SQL = (f"SELECT {_VOTER_ID_SQL} AS voter_id, {_us_date('dob')} AS dob, "
                         f"{_us_date('registration_date')} AS registration_date, {_us_date('last_vote')} AS last_vote, "
                         f"{_us_date('last_change_date')} AS last_change FROM voter_rows")

TEXTING_LIST_SQL = (f"SELECT {_FULL_NAME_SQL} AS name, {_VOTER_ID_SQL} AS voter_id, {_digits('mobile')} AS mobile, "
                    f"party, age, county, precinct FROM voter_rows WHERE {_ACTIVE_SQL} AND {_digits('mobile')} <> ''")

VOTER_ID_DUPLICATES_SQL = f"""
SELECT {_VOTER_ID_SQL} AS voter_id, count(*) AS records, count(DISTINCT r) AS versions
FROM voter_rows r
WHERE {_VOTER_ID_SQL} <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


def _state_sql(c: str) -> str:
    from doorknock.functions.contact import STATE_CODES
    s = f"upper(trim(regexp_replace({_blank(c)}, '\\s+', ' ', 'g')))"
    names = " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in STATE_CODES.items())
    return (f"CASE WHEN regexp_full_match({s}, '[A-Za-z]{{2}}') THEN {s} "
            f"ELSE coalesce(CASE {s} {names} END, substr({s}, 1, 2)) END")


CLEAN_STATE_CODES_SQL = f"SELECT {_VOTER_ID_SQL} AS voter_id, {_state_sql('mailing_state')} AS state FROM voter_rows"


def _slug(c: str) -> str:
    s = f"regexp_replace(regexp_replace({c}, '[^A-Za-z0-9._-]+', '_', 'g'), '^_+|_+$', '', 'g')"
    return f"CASE WHEN {s} = '' THEN 'blank' ELSE {s} END"


_PRECINCT_GROUP = f"CASE WHEN {_blank('precinct')} <> '' THEN {_blank('precinct')} ELSE '(Blank)' END"
_MUNICIPAL_GROUP = (f"CASE WHEN {_blank('municipality')} <> '' THEN {_blank('municipality')} "
                    f"WHEN {_blank('county')} <> '' THEN {_blank('county')} ELSE '(Blank)' END")
TURFS_BY_AREA_SQL = f"""
SELECT 'precinct' AS mode, {_VOTER_ID_SQL} AS voter_id, 'Turf_' || {_slug(_PRECINCT_GROUP)} AS turf_id
FROM voter_rows WHERE {_ACTIVE_SQL}
UNION ALL
SELECT 'municipality', {_VOTER_ID_SQL}, 'Turf_' || {_slug(_MUNICIPAL_GROUP)} FROM voter_rows WHERE {_ACTIVE_SQL}
"""

LIST_TOTALS_SQL = f"""
WITH a AS (
    SELECT coalesce(trim(hh_id), '') AS hh, {_ADDRESS_SQL} AS line, coalesce(trim(county), '') AS county
    FROM voter_rows WHERE {_ACTIVE_SQL}
)
SELECT count(*) AS individuals,
    CASE WHEN count(DISTINCT nullif(hh, '')) > 0 THEN count(DISTINCT nullif(hh, ''))
         WHEN count(DISTINCT nullif(line, '')) > 0 THEN count(DISTINCT nullif(line, '')) ELSE count(*) END AS households,
    CASE count(DISTINCT nullif(county, '')) WHEN 0 THEN '' WHEN 1 THEN min(nullif(county, '')) ELSE 'Multi-County' END AS area
FROM a
"""

# Election columns present in the voter file (others read as no vote, no party).
_PRESENT_ELECTIONS = {"g25", "p25", "g24", "p24", "g23", "p23", "g22", "p22", "g20"}


def _history_sql(kind: str, year: int) -> str:
    e = f"{kind.lower()}{year}"
    if e not in _PRESENT_ELECTIONS:
        return f"SELECT {_VOTER_ID_SQL} AS voter_id, '{kind}{year}' AS election, '' AS party, 'Did Not Vote' AS method " \
               f"FROM voter_rows WHERE {_ACTIVE_SQL}"
    u = f"upper(trim(coalesce({e}_vm, '')))"
    method = (f"CASE WHEN {u} = 'MB' THEN 'Mail Ballot' WHEN {u} = 'AP' THEN 'At Poll' "
              f"WHEN {u} IN ('P', 'PV', 'PROVISIONAL') THEN 'Provisional' ELSE 'Did Not Vote' END")
    return (f"SELECT {_VOTER_ID_SQL}, '{kind}{year}', upper(trim(coalesce({e}_p, ''))), {method} "
            f"FROM voter_rows WHERE {_ACTIVE_SQL}")


VOTE_HISTORY_LONG_SQL = "\nUNION ALL\n".join(_history_sql(k, y) for k in ("G", "P") for y in range(26, 19, -1))
