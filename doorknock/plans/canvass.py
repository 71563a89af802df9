"""Jobs over canvass results: ingest result sheets, join them to voters and
measure follow-up progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.functions.contact import best_phone_from_digits, full_name, phone_digits
from doorknock.functions.text import col_or_null, proper_case
from doorknock.operators import canvass as C
from doorknock.operators import progress as P
from doorknock.operators.summaries import offered_support_levels
from doorknock.operators.universe import Universe, select_universe, universe_members
from doorknock.plans.voters import active_voters, voters
from doorknock.session import cut_lineage, lasting_dir, shared_dir, source_key
from doorknock.sources.sheets import read_result_sheets, sheets_without_voter_id, write_street_template
from doorknock.sources.tables import read_table, table_path
from doorknock.sources.writers import write_csv, write_table


def street_results(spark: SparkSession, root: str) -> DataFrame:
    """Each voter's latest street-list result line (computed, not written)."""
    return C.latest_street_results(read_table(spark, root, "street_marks"))


def walk_results(spark: SparkSession, root: str) -> DataFrame:
    """Each voter's latest walk-sheet result line (computed, not written)."""
    return C.latest_walk_results(read_table(spark, root, "walk_marks"))


def ingest_street_results(spark: SparkSession, root: str) -> DataFrame:
    """Write the street results table of this source, replacing its earlier copy, and return it."""
    return write_table(street_results(spark, root), shared_dir(spark, "street_results", source_key(root)))


def ingest_walk_results(spark: SparkSession, root: str) -> DataFrame:
    """Write the walk results table of this source, replacing its earlier copy, and return it."""
    return write_table(walk_results(spark, root), shared_dir(spark, "walk_results", source_key(root)))


def import_street_sheets(spark: SparkSession, sheets: str) -> DataFrame:
    """Make the street results table from a folder of filled-in sheets.

    Beside the table it writes an empty sheet for the next round and a list of the
    sheets that have no voter ID column, whose lines are lost until that is mended."""
    out = shared_dir(spark, "street_sheets", source_key(sheets))
    write_street_template(spark, f"{out}/template")
    write_csv(sheets_without_voter_id(spark, sheets, "street"), f"{out}/without_voter_id")
    return write_table(C.latest_street_results(read_result_sheets(spark, sheets, "street")), f"{out}/results")


def voters_with_results(spark: SparkSession, root: str) -> DataFrame:
    """Active voters with both results tables attached and follow-up flags."""
    v = active_voters(spark, root)
    joined = C.with_all_results(v, street_results(spark, root), walk_results(spark, root))
    return C.with_follow_up_flags(joined)


def _contact_fields(v: DataFrame) -> list[Column]:
    c = lambda name: col_or_null(name, v.columns)
    name = full_name(c("first_name"), c("middle_name"), c("last_name"), c("name_suffix"))
    return [F.col("voter_id"), proper_case(name).alias("full_name"),
            best_phone_from_digits(*(phone_digits(c(x)) for x in ("mobile", "landline", "primary_phone"))).alias("phone"),
            c("county").alias("county"), c("precinct").alias("precinct")]


def universe_contacts(spark: SparkSession, root: str, universe: Universe) -> DataFrame:
    """The contact list of one universe; canvass results are read only if it filters on them."""
    results = None
    if universe.follow_up or universe.support_level:
        results = C.voters_followed_up(street_results(spark, root), walk_results(spark, root))
    v = select_universe(voters(spark, root), universe, results)
    return v.select(*_contact_fields(v))


def universe_contact_lists(spark: SparkSession, root: str, named: dict) -> DataFrame:
    """Write one contact list per named universe, in one pass over the voters, and return the lists' lines."""
    v = active_voters(spark, root)
    if any(u.follow_up or u.support_level for u in named.values()):
        v = C.with_follow_up_flags(C.with_all_results(v, street_results(spark, root), walk_results(spark, root)))
    members = universe_members(v, named).where(F.size("sets") > 0)
    names = F.array(*map(F.lit, named)) if named else F.array().cast("array<string>")
    # Cleaned once per voter, then repeated for each list.
    lines = members.select("sets", *_contact_fields(members)).select(F.explode("sets").alias("place"), "*").select(
        F.get(names, F.col("place")).alias("name"), "voter_id", "full_name", "phone", "county", "precinct")
    lines = cut_lineage(lines)
    # Together by list, so that a list has few files; by voter too, so that no task writes a large list alone.
    files = lines.withColumn("list", F.col("name")).repartitionByRange("list", "voter_id")
    write_csv(files, shared_dir(spark, "universe_contacts", source_key(root)), partition_by=["list"])
    return lines


def join_street_results(spark: SparkSession, root: str) -> DataFrame:
    v = active_voters(spark, root).select("voter_id")
    return C.join_results(v, street_results(spark, root), C.STREET_FIELDS)


def join_walk_results(spark: SparkSession, root: str) -> DataFrame:
    v = active_voters(spark, root).select("voter_id")
    return C.join_results(v, walk_results(spark, root), C.WALK_FIELDS)


def follow_up_stats(spark: SparkSession, root: str) -> DataFrame:
    return C.follow_up_stats(voters_with_results(spark, root))


def campaign_lists(spark: SparkSession, root: str) -> DataFrame:
    return C.campaign_lists(voters_with_results(spark, root))


def uncontacted_universe(spark: SparkSession, root: str) -> DataFrame:
    flagged = voters_with_results(spark, root)
    return flagged.where(~F.col("is_contacted")).select("voter_id", "county", "precinct")


def precinct_support_tally(spark: SparkSession, root: str) -> DataFrame:
    return C.precinct_support_tally(voters_with_results(spark, root))


def follow_up_universe_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Active voters and households under every combination of the follow-up filters."""
    return P.follow_up_universe_sizes(voters_with_results(spark, root),
                                      offered_support_levels(spark, walk_results(spark, root)))


def canvass_progress_by_day(spark: SparkSession, root: str) -> DataFrame:
    """First contacts per county and day, with running total and share of the county."""
    contacts = (P.contact_days(read_table(spark, root, "street_marks"), C.clean_street_lines, C.STREET_FIELDS)
                .union(P.contact_days(read_table(spark, root, "walk_marks"), C.clean_walk_lines, C.WALK_FIELDS)))
    return P.progress_by_day(active_voters(spark, root), contacts)


def upload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every uploaded result sheet's lines; unusable lines are
    written to a quarantine table with their reason."""
    known = voters(spark, root).select("voter_id")
    lines = cut_lineage(P.line_outcomes(read_table(spark, root, "street_marks"), known).withColumn("sheet", F.lit("street"))
                        .union(P.line_outcomes(read_table(spark, root, "walk_marks"), known).withColumn("sheet", F.lit("walk"))))
    unusable = lines.where(F.col("outcome").isin("no_id", "unmatched"))
    write_table(unusable.select("sheet", "upload_id", "line_no", "voter_id", F.col("outcome").alias("reason")),
                shared_dir(spark, "quarantined_lines", source_key(root)))
    return P.upload_outcomes(lines)


def recover_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Give result lines whose voter ID lost its leading zeros back to their voters.

    Writes both results tables anew with these lines in place and returns the lines."""
    known = voters(spark, root).select("voter_id")
    found = []
    for sheet, latest in (("street", C.latest_street_results), ("walk", C.latest_walk_results)):
        lines = cut_lineage(P.restore_voter_ids(read_table(spark, root, f"{sheet}_marks"), known))
        write_table(latest(lines), shared_dir(spark, f"recovered_{sheet}_results", source_key(root)))
        found.append(P.restored_lines(lines).select(F.lit(sheet).alias("sheet"), "*"))
    return found[0].union(found[1]).select("sheet", "upload_id", "line_no", "typed_id", "voter_id", "takes_effect")


def street_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the street results table current from arriving result-sheet lines
    (resuming from the query's checkpoint) and return the table."""
    from doorknock.streaming.results import run_results_stream
    return run_results_stream(spark, table_path(root, "street_marks"),
                              lasting_dir(spark, "street_results_stream", root), "street")


def walk_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the walk results table current from arriving walk-sheet lines
    (resuming from the query's checkpoint) and return the table."""
    from doorknock.streaming.results import run_results_stream
    return run_results_stream(spark, table_path(root, "walk_marks"),
                              lasting_dir(spark, "walk_results_stream", root), "walk")


def canvass_dashboard_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bring every county's follow-up figures up to date with the result lines that
    have arrived (resuming from the query's checkpoint) and return them."""
    from doorknock.streaming.dashboard import dashboard, start_dashboard
    people = active_voters(spark, root).select("voter_id", "county")
    folder = lasting_dir(spark, "county_follow_up", root)
    start_dashboard(people, table_path(root, "street_marks"), table_path(root, "walk_marks"), folder).awaitTermination()
    return dashboard(people, folder)


# Reference SQL (DuckDB, over a view named street_marks) used by the tests.
_MARK_SQL = "CASE WHEN upper(trim(coalesce({c}, ''))) IN ('X', 'Y', 'YES', 'TRUE', 'T', '1', 'CHECK', 'CHECKED') THEN 'X' ELSE '' END"

INGEST_STREET_RESULTS_SQL = r"""
WITH l AS (
    SELECT regexp_replace(trim(pa_id_number), '^(\d+)\.0+$', '\1') AS voter_id,
        """ + ",\n        ".join(_MARK_SQL.format(c=c) + f" AS {a}" for c, a in
                                  (("mark_f", "f"), ("mark_a", "a"), ("mark_u", "u"), ("mark_nh", "not_home"),
                                   ("yard_sign", "yard_sign"))) + r""",
        CASE WHEN notes IS NULL OR lower(trim(notes)) IN ('nan', 'none') THEN '' ELSE trim(notes) END AS notes,
        cast(uploaded_at AS TIMESTAMP) AS uploaded_at, upload_id, line_no
    FROM street_marks
), r AS (
    SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) AS k
    FROM l WHERE voter_id <> ''
)
SELECT voter_id, f, a, u, not_home, yard_sign, notes, uploaded_at FROM r WHERE k = 1
"""

_WALK_LATEST_SQL = r"""
WITH wl AS (
    SELECT regexp_replace(trim(pa_id_number), '^(\d+)\.0+$', '\1') AS voter_id,
        """ + _MARK_SQL.format(c="contacted") + r""" AS contacted,
        CASE WHEN result IS NULL OR lower(trim(result)) IN ('nan', 'none') THEN '' ELSE trim(result) END AS result,
        CASE WHEN support_level IS NULL OR lower(trim(support_level)) IN ('nan', 'none') THEN '' ELSE trim(support_level) END AS support_level,
        """ + _MARK_SQL.format(c="follow_up") + r""" AS follow_up,
        CASE WHEN notes IS NULL OR lower(trim(notes)) IN ('nan', 'none') THEN '' ELSE trim(notes) END AS walk_notes,
        uploaded_at, upload_id, line_no
    FROM walk_marks
), w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) AS k
                   FROM wl WHERE voter_id <> '') WHERE k = 1
)
"""

# Active voters with both results attached and the follow-up flags.  Result
# casing does not matter here: every test below ignores case.
_FLAGGED_SQL = _WALK_LATEST_SQL + ", s AS (" + INGEST_STREET_RESULTS_SQL + r"""),
v AS (
    SELECT regexp_replace(trim(pa_id_number), '^(\d+)\.0+$', '\1') AS voter_id, county, precinct
    FROM voter_rows WHERE upper(trim(coalesce(voter_status, ''))) = 'A'
), j AS (
    SELECT v.voter_id, v.county, v.precinct,
        coalesce(s.f, '') AS f, coalesce(s.a, '') AS a, coalesce(s.u, '') AS u,
        coalesce(s.not_home, '') AS not_home, coalesce(s.yard_sign, '') AS yard_sign, coalesce(s.notes, '') AS notes,
        coalesce(w.contacted, '') AS contacted, coalesce(w.result, '') AS result,
        coalesce(w.support_level, '') AS support_level, coalesce(w.follow_up, '') AS follow_up,
        coalesce(w.walk_notes, '') AS walk_notes
    FROM v LEFT JOIN s ON v.voter_id = s.voter_id LEFT JOIN w ON v.voter_id = w.voter_id
), flagged AS (
    SELECT *,
        (f <> '' OR a <> '' OR u <> '' OR not_home <> '' OR yard_sign <> '' OR notes <> '' OR contacted <> ''
         OR result <> '' OR support_level <> '' OR follow_up <> '' OR walk_notes <> '') AS is_contacted,
        (not_home = 'X' OR replace(upper(result), ' ', '') IN ('NOTHOME', 'NH')) AS is_not_home,
        follow_up = 'X' AS is_follow_up,
        lower(support_level) = 'strong' AS is_strong, lower(support_level) = 'lean' AS is_lean,
        lower(support_level) = 'undecided' AS is_undecided, lower(support_level) = 'oppose' AS is_oppose,
        yard_sign = 'X' AS is_yard_sign
    FROM j
)
"""

JOIN_STREET_RESULTS_SQL = _FLAGGED_SQL + "SELECT voter_id, f, a, u, not_home, yard_sign, notes FROM flagged"

FOLLOW_UP_STATS_SQL = _FLAGGED_SQL + """
, c AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE is_contacted) AS contacted,
        count(*) FILTER (WHERE is_not_home) AS not_home, count(*) FILTER (WHERE is_follow_up) AS follow_up,
        count(*) FILTER (WHERE is_strong) AS strong, count(*) FILTER (WHERE is_undecided) AS undecided
    FROM flagged
), m AS (
    SELECT 'contacted' AS measure, contacted AS voters, total FROM c
    UNION ALL SELECT 'not_home', not_home, total FROM c
    UNION ALL SELECT 'follow_up', follow_up, total FROM c
    UNION ALL SELECT 'strong', strong, total FROM c
    UNION ALL SELECT 'undecided', undecided, total FROM c
)
SELECT measure, voters, cast(round_even(voters * 100.0 / greatest(total, 1), 0) AS INTEGER) AS pct FROM m
"""

CAMPAIGN_LISTS_SQL = _FLAGGED_SQL + """
SELECT 'Re-Knock' AS preset, voter_id, county FROM flagged WHERE is_not_home
UNION ALL SELECT 'Follow-Up', voter_id, county FROM flagged WHERE is_follow_up
UNION ALL SELECT 'GOTV', voter_id, county FROM flagged WHERE is_strong
UNION ALL SELECT 'Persuasion', voter_id, county FROM flagged WHERE is_undecided
UNION ALL SELECT 'yard_sign', voter_id, county FROM flagged WHERE is_contacted
"""

UNCONTACTED_UNIVERSE_SQL = _FLAGGED_SQL + "SELECT voter_id, county, precinct FROM flagged WHERE NOT is_contacted"

PRECINCT_SUPPORT_TALLY_SQL = _FLAGGED_SQL + """
SELECT county, precinct, count(*) AS voters,
    count(*) FILTER (WHERE is_contacted) AS contacted, count(*) FILTER (WHERE is_not_home) AS not_home,
    count(*) FILTER (WHERE is_strong) AS strong, count(*) FILTER (WHERE is_lean) AS lean,
    count(*) FILTER (WHERE is_undecided) AS undecided, count(*) FILTER (WHERE is_oppose) AS oppose,
    count(*) FILTER (WHERE is_yard_sign) AS yard_signs
FROM flagged GROUP BY 1, 2
"""


def _title_runs_sql(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({c}), '(\\p{{L}}+|[^\\p{{L}}]+)'), "
            f"lambda p: upper(substr(p, 1, 1)) || substr(p, 2)), '')")


INGEST_WALK_RESULTS_SQL = _WALK_LATEST_SQL + f"""
SELECT voter_id, contacted, {_title_runs_sql('result')} AS result,
    {_title_runs_sql('support_level')} AS support_level, follow_up, walk_notes,
    cast(uploaded_at AS TIMESTAMP) AS uploaded_at
FROM w
"""

JOIN_WALK_RESULTS_SQL = _FLAGGED_SQL.replace(
    "coalesce(w.result, '') AS result", f"coalesce({_title_runs_sql('w.result')}, '') AS result").replace(
    "coalesce(w.support_level, '') AS support_level",
    f"coalesce({_title_runs_sql('w.support_level')}, '') AS support_level") + \
    "SELECT voter_id, contacted, result, support_level, follow_up, walk_notes FROM flagged"
