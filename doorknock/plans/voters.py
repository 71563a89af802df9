"""Jobs over the voter file: canonical fields, universes, counts and breakdowns.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected.  Column pruning keeps each scan to the
handful of raw columns the job touches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.functions.dates import parse_date
from doorknock.functions.text import blank, col_or_null, id_rule, up
from doorknock.operators import households as H
from doorknock.operators import summaries as S
from doorknock.operators.areas import precinct_statistics
from doorknock.operators.canonical import active, canonical_voter_id, canonical_voters, with_canonical
from doorknock.operators.universe import Universe, count_universes, select_universe, universe_overlap, universe_reports
from doorknock.session import cut_lineage, shared_dir, source_key
from doorknock.sources.headers import voter_fields
from doorknock.sources.tables import read_manifest, read_table, voter_shards
from doorknock.sources.writers import write_csv, write_table

ELECTION_DAY = _dt.date(2026, 11, 3)


def voters(spark: SparkSession, root: str) -> DataFrame:
    """Raw voter records with the canonical fields added."""
    return with_canonical(voter_shards(spark, root))


def active_voters(spark: SparkSession, root: str) -> DataFrame:
    return active(voters(spark, root))


def canonical_voters_job(spark: SparkSession, root: str) -> DataFrame:
    """The canonical voter fields of every record, repeats kept."""
    return canonical_voters(voter_shards(spark, root))


# The fixed universe of the headline county count: active voters aged 30 to
# 60 who voted in 2 to 4 of the last four general elections.
HEADLINE_UNIVERSE = Universe(age=(30.0, 60.0), vote_history_kind="General", vote_history=(2.0, 4.0))


def county_universe_counts(spark: SparkSession, root: str) -> DataFrame:
    v = select_universe(voters(spark, root), HEADLINE_UNIVERSE)
    return S.county_universe_counts(v)


# A fixed universe mixing demographic, range, history, mail and channel filters.
SAMPLE_UNIVERSE = Universe(party=("D", "O"), gender=("F", "U"), age=(25.0, 70.0),
                           vote_history_kind="All", vote_history=(1.0, 4.0),
                           mail_score=(10.0, 90.0), channels={"has_mobile": True})


def select_universe_job(spark: SparkSession, root: str) -> DataFrame:
    v = select_universe(voters(spark, root), SAMPLE_UNIVERSE)
    v = v.where(F.col("mail_application") != "DEC")
    return v.select("voter_id", "county", "precinct")


def unified_households(spark: SparkSession, root: str) -> DataFrame:
    """One household for every voter, whatever household numbers and addresses say on their own."""
    return H.unified_households(voters(spark, root))


def counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    return S.counts_by_area(active_voters(spark, root))


def universe_metrics(spark: SparkSession, root: str) -> DataFrame:
    return S.universe_metrics(active_voters(spark, root))


def category_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return S.category_breakdowns(active_voters(spark, root))


def breakdown_with_blanks(spark: SparkSession, root: str) -> DataFrame:
    return S.breakdown_with_blanks(active_voters(spark, root))


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    return S.age_bands(active_voters(spark, root))


def facet_bounds(spark: SparkSession, root: str) -> DataFrame:
    return S.facet_bounds(active_voters(spark, root))


def party_shares_by_county(spark: SparkSession, root: str) -> DataFrame:
    return S.party_shares_by_county(active_voters(spark, root))


def vote_method_by_county(spark: SparkSession, root: str) -> DataFrame:
    return S.vote_method_by_county(active_voters(spark, root))


def approx_households_by_precinct(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_households_by_precinct(active_voters(spark, root))


def approx_age_quantiles_by_county(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_age_quantiles_by_county(active_voters(spark, root))


def contact_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.contact_channel_counts(active_voters(spark, root))


def vote_history_distribution(spark: SparkSession, root: str) -> DataFrame:
    return S.vote_history_distribution(active_voters(spark, root))


def new_registrations(spark: SparkSession, root: str, months: int = 6,
                      as_of: _dt.date = ELECTION_DAY) -> DataFrame:
    """Active voters registered in the ``months`` before ``as_of`` (no upper bound)."""
    v = select_universe(voters(spark, root), Universe(new_reg_months=months))
    return v.select("voter_id", "registered_at", "county")


def mail_chase_universe(spark: SparkSession, root: str) -> DataFrame:
    """Approved mail applicants whose ballot is not yet voted or not sent."""
    u = Universe(mail_application=("APP",), mail_ballot=("NV", "NS"))
    v = select_universe(voters(spark, root), u)
    return v.select("voter_id", "mail_ballot", "mail_permanent", "has_mobile", "county")


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    from doorknock.operators.lists import decode_labels as decode
    return decode(active_voters(spark, root))


def import_voter_dataset(spark: SparkSession, manifest: str, tier: str = "detail") -> DataFrame:
    """Write the records of the shards that a manifest lists as one table and return it.

    Shards may name the same field differently.  All text is trimmed, with blanks
    as '', and fields that no shard has are there too."""
    v = read_manifest(spark, manifest, tier)
    fields = [f for f in voter_fields(v.columns) if f != "pa_id_number"]
    text = [f for f, kind in v.dtypes if kind == "string" or f in fields]
    table = v.select(id_rule(col_or_null("pa_id_number", v.columns)).alias("voter_id"),
                     *(blank(col_or_null(f, v.columns)).alias(f) for f in dict.fromkeys([*fields, *text]) if f != "pa_id_number"),
                     *(c for c in v.columns if c not in text and c != "pa_id_number"))
    return write_table(table, shared_dir(spark, "voter_dataset", source_key(f"{manifest} {tier}")))


def saved_universes(spark: SparkSession, root: str) -> dict:
    """The saved filter sets by name: small configuration rows, compiled on the driver."""
    saved = read_table(spark, root, "saved_universes").select("name", "filters")
    return {row["name"]: Universe.from_json(row["filters"]) for row in saved.toLocalIterator()}


def saved_universe_counts(spark: SparkSession, root: str) -> DataFrame:
    """Voters in every saved universe, counted in one pass over the voter file."""
    return count_universes(voters(spark, root), saved_universes(spark, root))


def saved_universe_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Saved universes that share voters, so that nobody is contacted from two lists."""
    return universe_overlap(voters(spark, root), saved_universes(spark, root))


def saved_universe_reports(spark: SparkSession, root: str) -> DataFrame:
    """The summary report of every saved universe: overview, party, gender and age breakdown."""
    return universe_reports(voters(spark, root), saved_universes(spark, root))


def build_precinct_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Compute the precinct statistics from the voter file and write them as the CSV that area reports read."""
    since = F.add_months(F.lit(ELECTION_DAY), -6).cast("timestamp")
    stats = cut_lineage(precinct_statistics(active_voters(spark, root), since))
    write_csv(stats, shared_dir(spark, "precinct_statistics", source_key(root)))
    return stats


CURRENT_FIELDS = ["voter_status", "first_name", "last_name", "hh_id", "county", "precinct", "party", "mobile", "email",
                  "last_change_date"]


def newest_records(raw: DataFrame, fields: list[str]) -> DataFrame:
    """voter_id, ``fields`` and records: every voter's newest record and how many there are.

    Records of one day are told apart by ``fields``, in their order.  So the first
    of the fields are the same however many follow, and a job that needs few moves few.

    Records meet by voter before they are compared: whole records are sorted for
    that, and a task would otherwise sort all that it reads of the input."""
    record = F.struct(parse_date(F.col("last_change_date")).alias("_changed"), *(F.col(f"`{c}`") for c in fields))
    return (raw.select(canonical_voter_id(F.col("pa_id_number")).alias("voter_id"), record.alias("record"))
            .where("voter_id != ''").repartition("voter_id")
            .groupBy("voter_id").agg(F.max("record").alias("record"), F.count("*").alias("records"))
            .select("voter_id", *(F.col(f"record.`{c}`").alias(c) for c in fields), "records"))


def current_voter_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest record of every voter with all its columns; return the main ones and the number of records."""
    raw = voter_shards(spark, root)
    newest = newest_records(raw, [*CURRENT_FIELDS, *(c for c in raw.columns if c not in CURRENT_FIELDS)])
    written = write_table(newest.select("voter_id", *(F.col(f"`{c}`") for c in raw.columns), "records"), shared_dir(spark, "current_voters", source_key(root)))
    return written.select("voter_id", *CURRENT_FIELDS, "records")


COMPARED_FIELDS = [c for c in CURRENT_FIELDS if c != "last_change_date"]


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Voters that one release of the voter file has and the other has not, and every field that differs.

    ``old`` and ``new`` are raw records; each voter's newest record counts.  Outer
    spaces, case and the kind of blank make no difference.  Both releases meet in
    one aggregation by voter, which also takes voters with very many records."""
    record = F.struct(parse_date(F.col("last_change_date")).alias("_changed"), *CURRENT_FIELDS)
    both = old.select("pa_id_number", record.alias("old"), F.lit(None).alias("new")).union(
        new.select("pa_id_number", F.lit(None).alias("old"), record.alias("new")))
    voter = (both.select(canonical_voter_id(F.col("pa_id_number")).alias("voter_id"), "old", "new").where("voter_id != ''")
             .repartition("voter_id").groupBy("voter_id").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    nothing = F.lit(None).cast("string")
    line = lambda field, a, b: F.struct(F.lit(field).alias("field"), a.cast("string").alias("old_value"), b.cast("string").alias("new_value"))
    fields = [(c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in COMPARED_FIELDS]
    differing = F.array_compact(F.array(*(F.when(up(a) != up(b), line(c, a, b)) for c, a, b in fields)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (voter.withColumn("change", change)
            .select("voter_id", "change", F.inline(F.when(F.col("change") == "changed", differing)
                                                   .otherwise(F.array(line("", nothing, nothing))))))


def summary_tables(spark: SparkSession, root: str) -> DataFrame:
    """The statewide overview and County, USC, STS, STH tables (not written)."""
    return S.district_summaries(active_voters(spark, root))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    from doorknock.plans.canvass import walk_results
    return S.facet_values(active_voters(spark, root), walk_results(spark, root))


def ingest_voter_file(spark: SparkSession, root: str) -> DataFrame:
    """Read every voter-file shard by column name, derive the canonical fields
    and write the canonical voter table of this source partitioned by county,
    replacing its earlier copy.  Returns the rows written.

    Later jobs that read this table get partition pruning on county and
    filter pushdown on the already-cleaned status and flags."""
    table = canonical_voters(voter_shards(spark, root))
    # A partition folder cannot tell a blank county from a missing one, so the value itself is stored too.
    stored = table.withColumn("county_value", F.col("county"))
    path = shared_dir(spark, "canonical_voters", source_key(root))
    back = write_table(stored, path, partition_by=["county"]).withColumn("county", F.col("county_value"))
    return back.select(*table.columns)


def summary_tables_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the statewide overview and the County, USC, STS and STH tables
    (one folder per level, CSV with header) and return their rows."""
    tables = cut_lineage(summary_tables(spark, root))
    out = shared_dir(spark, "summary_tables", source_key(root))
    write_csv(tables.repartition("level"), out, partition_by=["level"])
    return tables


def mail_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Each active voter's learned probability of applying for a mail ballot."""
    from doorknock.operators.models import mail_propensity
    return mail_propensity(active_voters(spark, root))


def support_level_model(spark: SparkSession, root: str) -> DataFrame:
    """Each active voter's learned probability of being a supporter."""
    from doorknock.operators.models import support_score
    from doorknock.plans.canvass import walk_results
    return support_score(active_voters(spark, root), walk_results(spark, root))


def turnout_model(spark: SparkSession, root: str) -> DataFrame:
    """Each active voter's learned probability of voting in the last and in the next general election."""
    from doorknock.operators.models import turnout
    return turnout(active_voters(spark, root))


# Reference SQL (DuckDB, over a view named voter_rows) used by the tests.
# The CTE derives the canonical fields the jobs above use.
_ACTIVE_VOTERS_SQL = r"""
WITH raw AS (
    SELECT *,
        try_cast(trim(age) AS DOUBLE) AS _age
    FROM voter_rows
), v AS (
    SELECT *,
        regexp_replace(trim(pa_id_number), '^(\d+)\.0+$', '\1') AS voter_id,
        upper(trim(coalesce(voter_status, ''))) AS status,
        nullif(trim(hh_id), '') AS household_key,
        CASE WHEN isnan(_age) THEN NULL ELSE _age END AS age_num,
        coalesce(trim(email), '') NOT IN ('', 'None', 'NONE', 'nan', 'NAN') AS has_email,
        coalesce(trim(landline), '') NOT IN ('', 'None', 'NONE', 'nan', 'NAN') AS has_landline,
        coalesce(trim(mobile), '') NOT IN ('', 'None', 'NONE', 'nan', 'NAN') AS has_mobile,
        upper(trim(coalesce(mib_applied, ''))) AS mail_application,
        upper(trim(coalesce(mib_ballot, ''))) AS mail_ballot,
        CASE WHEN upper(trim(coalesce(mb_perm, ''))) IN ('TRUE', 'T', 'YES', 'Y', '1') THEN 'Y'
             WHEN upper(trim(coalesce(mb_perm, ''))) IN ('FALSE', 'F', 'NO', 'N', '0') THEN 'N'
             ELSE '' END AS mail_permanent
    FROM raw
)
"""


def _vote_count_sql(column: str) -> str:
    value = f"try_cast(trim(cast({column} AS VARCHAR)) AS DOUBLE)"
    return f"cast(coalesce(CASE WHEN isnan({value}) THEN NULL ELSE round({value}) END, 0) AS BIGINT)"


COUNTY_UNIVERSE_COUNTS_SQL = _ACTIVE_VOTERS_SQL + f"""
SELECT coalesce(county, '(Blank)') AS area, count(*) AS individuals,
       count(DISTINCT household_key) + count(*) FILTER (WHERE household_key IS NULL) AS households
FROM v
WHERE status = 'A' AND age_num BETWEEN 30 AND 60 AND {_vote_count_sql('v4g')} BETWEEN 2 AND 4
GROUP BY 1
"""

UNIVERSE_METRICS_SQL = _ACTIVE_VOTERS_SQL + """
SELECT count(*) AS voters,
       count(DISTINCT household_key) + count(*) FILTER (WHERE household_key IS NULL) AS households,
       count(*) FILTER (WHERE has_email) AS emails,
       count(*) FILTER (WHERE has_landline) AS landlines,
       count(*) FILTER (WHERE has_mobile) AS mobiles,
       count(DISTINCT county) AS counties,
       count(DISTINCT precinct) AS precincts
FROM v WHERE status = 'A'
"""

CONTACT_CHANNEL_COUNTS_SQL = _ACTIVE_VOTERS_SQL + """
SELECT has_email, has_landline, has_mobile, count(*) AS voters
FROM v WHERE status = 'A'
GROUP BY 1, 2, 3
"""

AGE_BANDS_SQL = _ACTIVE_VOTERS_SQL + """
SELECT band, band_order, count(*) AS voters FROM (
    SELECT
        CASE WHEN age_num IS NULL THEN 'Blank/Unknown' WHEN age_num < 18 THEN 'Under 18'
             WHEN age_num <= 24 THEN '18-24' WHEN age_num <= 34 THEN '25-34'
             WHEN age_num <= 44 THEN '35-44' WHEN age_num <= 54 THEN '45-54'
             WHEN age_num <= 64 THEN '55-64' WHEN age_num <= 74 THEN '65-74' ELSE '75+' END AS band,
        CASE WHEN age_num IS NULL THEN 99 WHEN age_num < 18 THEN 1 WHEN age_num <= 24 THEN 2
             WHEN age_num <= 34 THEN 3 WHEN age_num <= 44 THEN 4 WHEN age_num <= 54 THEN 5
             WHEN age_num <= 64 THEN 6 WHEN age_num <= 74 THEN 7 ELSE 8 END AS band_order
    FROM v WHERE status = 'A')
GROUP BY 1, 2
"""

BREAKDOWN_WITH_BLANKS_SQL = _ACTIVE_VOTERS_SQL + """
SELECT 'Party' AS dimension, coalesce(nullif(trim(party), ''), 'Blank/Unknown') AS label, count(*) AS voters
FROM v WHERE status = 'A' GROUP BY 1, 2
UNION ALL
SELECT 'Gender', coalesce(nullif(trim(gender), ''), 'Blank/Unknown'), count(*)
FROM v WHERE status = 'A' GROUP BY 1, 2
UNION ALL
SELECT 'Age_Range', coalesce(nullif(trim(age_range), ''), 'Blank/Unknown'), count(*)
FROM v WHERE status = 'A' GROUP BY 1, 2
"""

VOTE_HISTORY_DISTRIBUTION_SQL = _ACTIVE_VOTERS_SQL + f"""
SELECT 'all' AS kind, {_vote_count_sql('v4a')} AS votes, count(*) AS voters FROM v WHERE status = 'A' GROUP BY 1, 2
UNION ALL
SELECT 'general', {_vote_count_sql('v4g')}, count(*) FROM v WHERE status = 'A' GROUP BY 1, 2
UNION ALL
SELECT 'primary', {_vote_count_sql('v4p')}, count(*) FROM v WHERE status = 'A' GROUP BY 1, 2
"""

MAIL_CHASE_UNIVERSE_SQL = _ACTIVE_VOTERS_SQL + """
SELECT voter_id, mail_ballot, mail_permanent, has_mobile, county
FROM v
WHERE status = 'A' AND mail_application = 'APP' AND mail_ballot IN ('NV', 'NS')
"""

_GEO_LEVELS_SQL = [("County", "county"), ("Municipality", "municipality"), ("Precinct", "precinct"),
                   ("USC", "usc"), ("STS", "sts"), ("STH", "sth"), ("School District", "school_district")]

COUNTS_BY_AREA_SQL = _ACTIVE_VOTERS_SQL + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{label}' AS level, coalesce(cast({col} AS VARCHAR), '(Blank)') AS area, household_key "
    f"FROM v WHERE status = 'A'" for label, col in _GEO_LEVELS_SQL) + """
), agg AS (
    SELECT level, area, count(*) AS individuals,
           count(DISTINCT household_key) + count(*) FILTER (WHERE household_key IS NULL) AS households
    FROM long GROUP BY 1, 2
)
SELECT level, area, individuals, households,
       cast(row_number() OVER (PARTITION BY level ORDER BY individuals DESC, area) AS INTEGER) AS rank
FROM agg
"""

CATEGORY_BREAKDOWNS_SQL = _ACTIVE_VOTERS_SQL + """
, long AS (
    SELECT 'party_group' AS dimension,
           CASE WHEN upper(trim(coalesce(party, ''))) IN ('D', 'R') THEN upper(trim(party)) ELSE 'O' END AS label
    FROM v WHERE status = 'A'
    UNION ALL
    SELECT 'gender_group',
           CASE WHEN upper(trim(coalesce(gender, ''))) IN ('', 'NONE', 'NAN') THEN 'U' ELSE upper(trim(gender)) END
    FROM v WHERE status = 'A'
    UNION ALL
    SELECT 'age_range', nullif(trim(age_range), '') FROM v WHERE status = 'A'
), agg AS (
    SELECT dimension, label, count(*) AS voters FROM long WHERE label IS NOT NULL AND label <> '' GROUP BY 1, 2
)
SELECT dimension, label, voters,
       cast(row_number() OVER (PARTITION BY dimension ORDER BY voters DESC, label) AS INTEGER) AS rank
FROM agg
"""

FACET_BOUNDS_SQL = _ACTIVE_VOTERS_SQL + r"""
, s AS (
    SELECT age_num,
           try_cast(regexp_replace(coalesce(mb_aprop_score, ''), '[^0-9.\-]', '', 'g') AS DOUBLE) AS score
    FROM v WHERE status = 'A'
)
SELECT cast(trunc(min(age_num)) AS BIGINT) AS age_min, cast(trunc(max(age_num)) AS BIGINT) AS age_max,
       min(CASE WHEN isnan(score) THEN NULL ELSE score END) AS score_min,
       max(CASE WHEN isnan(score) THEN NULL ELSE score END) AS score_max
FROM s
"""

PARTY_SHARES_BY_COUNTY_SQL = _ACTIVE_VOTERS_SQL + """
, c AS (
    SELECT county,
           CASE WHEN upper(trim(coalesce(party, ''))) IN ('D', 'R') THEN upper(trim(party)) ELSE 'O' END AS party_group,
           count(*) AS voters
    FROM v WHERE status = 'A' GROUP BY 1, 2
)
SELECT county, party_group, voters,
       CASE WHEN sum(voters) OVER (PARTITION BY county) = 0 THEN 0.0
            ELSE voters * 100.0 / sum(voters) OVER (PARTITION BY county) END AS share_pct
FROM c
"""


def _method_sql(column: str | None) -> str:
    if column is None:
        return "'Did Not Vote'"
    u = f"upper(trim(coalesce({column}, '')))"
    return (f"CASE WHEN {u} = 'MB' THEN 'Mail Ballot' WHEN {u} = 'AP' THEN 'At Poll' "
            f"WHEN {u} IN ('P', 'PV', 'PROVISIONAL') THEN 'Provisional' ELSE 'Did Not Vote' END")


# Method columns present in the voter file; the other elections read as no vote.
_PRESENT_METHOD_COLUMNS = {"g25_vm", "p25_vm", "g24_vm", "p24_vm", "g23_vm", "p23_vm", "g22_vm", "p22_vm",
                           "g20_vm"}

VOTE_METHOD_BY_COUNTY_SQL = _ACTIVE_VOTERS_SQL + ", long AS (" + " UNION ALL ".join(
    f"SELECT county, '{kind}{year}' AS election, "
    f"{_method_sql(f'{kind.lower()}{year}_vm' if f'{kind.lower()}{year}_vm' in _PRESENT_METHOD_COLUMNS else None)}"
    f" AS method FROM v WHERE status = 'A'"
    for kind in ("G", "P") for year in range(26, 19, -1)) + """
)
SELECT county, election, method, count(*) AS voters FROM long GROUP BY 1, 2, 3
"""

# Registration dates: M/D/YYYY, M/D/YY (00-68 are 20xx) or YYYY-MM-DD.
_REGISTERED_AT_SQL = r"""
CASE
    WHEN regexp_full_match(trim(registration_date), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(printf('%04d-%02d-%02d',
        cast(regexp_extract(trim(registration_date), '^(\d+)-(\d+)-(\d+)$', 1) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)-(\d+)-(\d+)$', 2) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)-(\d+)-(\d+)$', 3) AS INTEGER)), '%Y-%m-%d')
    WHEN regexp_full_match(trim(registration_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(printf('%04d-%02d-%02d',
        cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 3) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 1) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 2) AS INTEGER)), '%Y-%m-%d')
    WHEN regexp_full_match(trim(registration_date), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(printf('%04d-%02d-%02d',
        CASE WHEN cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 3) AS INTEGER) <= 68
             THEN 2000 ELSE 1900 END + cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 3) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 1) AS INTEGER),
        cast(regexp_extract(trim(registration_date), '^(\d+)/(\d+)/(\d+)$', 2) AS INTEGER)), '%Y-%m-%d')
END
"""

NEW_REGISTRATIONS_SQL = _ACTIVE_VOTERS_SQL + f"""
, r AS (SELECT voter_id, status, county, {_REGISTERED_AT_SQL} AS registered_at FROM v)
SELECT voter_id, registered_at, county FROM r
WHERE status = 'A' AND registered_at >= TIMESTAMP '2026-05-03'
"""

SELECT_UNIVERSE_SQL = _ACTIVE_VOTERS_SQL + rf"""
, s AS (
    SELECT *,
        CASE WHEN upper(trim(coalesce(party, ''))) IN ('D', 'R') THEN upper(trim(party)) ELSE 'O' END AS party_group,
        CASE WHEN upper(trim(coalesce(gender, ''))) IN ('', 'NONE', 'NAN') THEN 'U' ELSE upper(trim(gender)) END AS gender_group,
        try_cast(regexp_replace(coalesce(mb_aprop_score, ''), '[^0-9.\-]', '', 'g') AS DOUBLE) AS score
    FROM v
)
SELECT voter_id, county, precinct FROM s
WHERE status = 'A' AND party_group IN ('D', 'O') AND gender_group IN ('F', 'U')
  AND age_num BETWEEN 25 AND 70 AND {_vote_count_sql('v4a')} BETWEEN 1 AND 4
  AND CASE WHEN isnan(score) THEN NULL ELSE score END BETWEEN 10 AND 90
  AND mail_application <> 'DEC' AND has_mobile
"""

CANONICAL_VOTERS_SQL = _ACTIVE_VOTERS_SQL + rf"""
SELECT voter_id, status,
    CASE WHEN upper(trim(coalesce(party, ''))) IN ('D', 'R') THEN upper(trim(party)) ELSE 'O' END AS party_group,
    CASE WHEN upper(trim(coalesce(gender, ''))) IN ('', 'NONE', 'NAN') THEN 'U' ELSE upper(trim(gender)) END AS gender_group,
    age_num, {_REGISTERED_AT_SQL} AS registered_at, has_email, has_landline, has_mobile,
    mail_application, mail_ballot,
    CASE WHEN isnan(try_cast(regexp_replace(coalesce(mb_aprop_score, ''), '[^0-9.\-]', '', 'g') AS DOUBLE)) THEN NULL
         ELSE try_cast(regexp_replace(coalesce(mb_aprop_score, ''), '[^0-9.\-]', '', 'g') AS DOUBLE) END AS mail_score,
    mail_permanent, household_key, county
FROM v
"""

SUMMARY_TABLES_SQL = _ACTIVE_VOTERS_SQL + """
, c AS (
    SELECT *,
        CASE WHEN upper(trim(coalesce(party, ''))) IN ('D', 'R') THEN upper(trim(party)) ELSE 'O' END AS pg,
        CASE WHEN upper(trim(coalesce(gender, ''))) IN ('', 'NONE', 'NAN') THEN 'U' ELSE upper(trim(gender)) END AS gg
    FROM v WHERE status = 'A'
), long AS (
    SELECT 'State' AS level, 'All' AS area, * FROM c
    UNION ALL SELECT 'County', cast(county AS VARCHAR), * FROM c
    UNION ALL SELECT 'USC', cast(usc AS VARCHAR), * FROM c
    UNION ALL SELECT 'STS', cast(sts AS VARCHAR), * FROM c
    UNION ALL SELECT 'STH', cast(sth AS VARCHAR), * FROM c
)
SELECT level, area, count(*) AS voters,
    count(DISTINCT household_key) + count(*) FILTER (WHERE household_key IS NULL) AS households,
    count(*) FILTER (WHERE pg = 'D') AS dem, count(*) FILTER (WHERE pg = 'R') AS rep,
    count(*) FILTER (WHERE pg = 'O') AS other,
    count(*) FILTER (WHERE gg = 'M') AS male, count(*) FILTER (WHERE gg = 'F') AS female,
    count(*) FILTER (WHERE gg NOT IN ('M', 'F')) AS neither,
    count(*) FILTER (WHERE mail_application = 'APP') AS applied,
    count(*) FILTER (WHERE mail_application = 'DEC') AS declined,
    count(*) FILTER (WHERE mail_application = 'DNA') AS did_not_apply,
    count(*) FILTER (WHERE mail_ballot = 'NS') AS not_sent, count(*) FILTER (WHERE mail_ballot = 'NV') AS not_voted,
    count(*) FILTER (WHERE mail_ballot = 'V') AS voted, count(*) FILTER (WHERE mail_permanent = 'Y') AS permanent,
    count(*) FILTER (WHERE has_email) AS emails, count(*) FILTER (WHERE has_mobile) AS mobiles
FROM long GROUP BY 1, 2
"""
