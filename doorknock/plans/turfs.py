"""Jobs that cut turfs, build walking-order lists and export turf packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.operators import canvass as C
from doorknock.operators import progress as P
from doorknock.operators import turfs as TF
from doorknock.operators.summaries import offered_support_levels
from doorknock.plans.canvass import street_results, walk_results
from doorknock.plans.voters import active_voters, voters
from doorknock.session import cut_lineage, shared_dir, source_key
from doorknock.sources.writers import write_csv

DOOR_TARGET = 50
VOTER_TARGET = 100


def turfed_by_doors(spark: SparkSession, root: str, target: int = DOOR_TARGET) -> DataFrame:
    """Active voters with their door-count turf (turf_no, turf_id)."""
    return TF.turfs_by_doors(active_voters(spark, root), target)


def turfs_by_doors(spark: SparkSession, root: str) -> DataFrame:
    return turfed_by_doors(spark, root).select("voter_id", "turf_id")


# Lines of one file of the door report; only larger precincts take several files.
REPORT_FILE_LINES = 500_000


def door_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the door-to-door report of every precinct, with columns for the canvasser's
    marks, and a summary of people and addresses; return the report's lines.

    A precinct is one file.  Only where it is very large is it cut into files whose
    names follow the order of the lines, so that no task writes it alone."""
    report = cut_lineage(TF.door_report(voters(spark, root), street_results(spark, root)))
    out = shared_dir(spark, "door_report", source_key(root))
    part = F.floor((F.col("line") - 1) / REPORT_FILE_LINES)
    files = (report.withColumns({"part": part, **{c: F.lit("") for c in ("F", "A", "U")}})
             .repartitionByRange("precinct", "part").sortWithinPartitions("precinct", "line"))
    # Folder names can't tell an empty precinct from a missing one.
    named = files.withColumn("list", F.when(F.col("precinct") == "", TF.BLANK_GROUP).otherwise(F.col("precinct")))
    write_csv(named.select("list", *(c for c in TF.REPORT_COLUMNS if c != "yard_sign"), "F", "A", "U", "yard_sign"),
              f"{out}/lists", partition_by=["list"])
    write_csv(TF.precinct_totals(report).orderBy("precinct"), f"{out}/summary")
    return report


def turfs_by_doors_per_precinct(spark: SparkSession, root: str) -> DataFrame:
    """Door-count turfs that never span two precincts."""
    return (TF.turfs_by_doors_per_precinct(active_voters(spark, root), DOOR_TARGET)
            .select("voter_id", "precinct", "turf_id"))


def turfs_by_voters(spark: SparkSession, root: str) -> DataFrame:
    return TF.turfs_by_voters(active_voters(spark, root), VOTER_TARGET).select("voter_id", "turf_id")


def turfs_by_area(spark: SparkSession, root: str) -> DataFrame:
    return TF.turfs_by_area(active_voters(spark, root))


def turf_summary(spark: SparkSession, root: str) -> DataFrame:
    return TF.turf_summary(turfed_by_doors(spark, root))


def turf_totals(spark: SparkSession, root: str) -> DataFrame:
    return TF.turf_totals(turfed_by_doors(spark, root))


def first_turfs(spark: SparkSession, root: str) -> DataFrame:
    return TF.first_turfs(turfed_by_doors(spark, root), 5)


def turf_roster(spark: SparkSession, root: str) -> DataFrame:
    return TF.turf_roster(turfed_by_doors(spark, root))


def turf_packets_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one roster CSV per turf (without the turf column) and the turf
    summary CSV; return the roster rows with their packet names."""
    turfed = turfed_by_doors(spark, root)
    roster = cut_lineage(TF.turf_roster(turfed).withColumn("packet", TF.packet_name(F.col("turf_id"))))
    out = shared_dir(spark, "turf_packets", source_key(root))
    # All rows of a packet go to one task, so each packet is one file.
    files = roster.repartition("packet").sortWithinPartitions("packet", "voter_id")
    write_csv(files.drop("turf_id"), f"{out}/packets", partition_by=["packet"], many_files=True)
    # One file, but every task helps to count.
    write_csv(TF.turf_summary(turfed).repartition(1), f"{out}/summary")
    return roster.select("turf_id", "packet", "voter_id", "name", "address1", "county", "precinct")


def canvass_coverage_by_turf(spark: SparkSession, root: str) -> DataFrame:
    turfed = turfed_by_doors(spark, root)
    joined = C.with_follow_up_flags(
        C.with_all_results(turfed, street_results(spark, root), walk_results(spark, root)))
    agg = joined.groupBy("turf_id").agg(
        F.count("*").alias("voters"), F.count_if("is_contacted").cast("bigint").alias("contacted"),
        F.count_if("is_not_home").cast("bigint").alias("not_home"))
    return agg.withColumn("contacted_pct", F.col("contacted") * 100.0 / F.col("voters"))


def street_list(spark: SparkSession, root: str) -> DataFrame:
    joined = C.with_all_results(active_voters(spark, root), street_results(spark, root),
                                walk_results(spark, root))
    return TF.street_list(joined)


def address_groups(spark: SparkSession, root: str) -> DataFrame:
    return TF.address_groups(street_list(spark, root))


def walk_sheet_pages(spark: SparkSession, root: str) -> DataFrame:
    return TF.walk_sheet_pages(street_list(spark, root))


def street_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """Sheet number of every address of the street list, per precinct."""
    return TF.street_list_pages(street_list(spark, root))


def door_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """Sheet number of every door-list line, per precinct."""
    return TF.door_list_pages(door_list(spark, root))


def walk_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """Sheet number of every walk-list address, per precinct."""
    return TF.walk_list_pages(walk_list(spark, root))


def street_tracking_table(spark: SparkSession, root: str) -> DataFrame:
    cols = ["precinct", "street_group", "address_line", "full_name", "phone", "party", "sex", "age",
            "voter_id", *C.STREET_FIELDS, "seq"]
    return street_list(spark, root).select(*cols)


def walk_tracking_table(spark: SparkSession, root: str) -> DataFrame:
    cols = ["precinct", "street_group", "address_line", "full_name", "phone", "party", "sex", "age",
            "voter_id", *C.WALK_FIELDS, "seq"]
    return street_list(spark, root).select(*cols)


def street_mark_filter(spark: SparkSession, root: str) -> DataFrame:
    s = street_list(spark, root)
    kept = s.where((F.trim("f") != "") & (F.trim("not_home") == ""))
    return kept.select("voter_id", "precinct", "seq")


def walk_result_filter(spark: SparkSession, root: str) -> DataFrame:
    s = street_list(spark, root)
    squeezed = F.regexp_replace(F.lower("result"), r"[ \-]", "")
    kept = s.where((F.col("contacted") != "") & ~squeezed.isin("nothome", "nh")
                   & F.lower(F.trim("support_level")).isin("strong", "lean"))
    return kept.select("voter_id", "precinct", "support_level", "seq")


def list_filter_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many voters and addresses of the street list every choice of its result filters leaves."""
    walk = walk_results(spark, root)
    v = C.with_all_results(active_voters(spark, root), street_results(spark, root), walk)
    listed = cut_lineage(v.select(*TF.street_address(v), *C.RESULT_FIELDS))
    return P.list_filter_sizes(listed, offered_support_levels(spark, walk))


def precinct_household_counts(spark: SparkSession, root: str) -> DataFrame:
    return TF.precinct_household_counts(active_voters(spark, root))


def household_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Households per precinct under each household definition in use."""
    return TF.household_count_audit(active_voters(spark, root))


def second_pass_walk_sheets(spark: SparkSession, root: str) -> DataFrame:
    """New walk sheets for each reason to visit voters again."""
    # Sheets show neither phones nor personal details, so the street list is sorted without them.
    v = active_voters(spark, root).drop("mobile", "landline", "primary_phone", "party", "gender", "age")
    street = TF.street_list(C.with_all_results(v, street_results(spark, root), walk_results(spark, root)))
    return TF.second_pass_walk_sheets(cut_lineage(
        street.select("precinct", "seq", "street_group", "address_line", "voter_id", *C.RESULT_FIELDS)))


def list_totals(spark: SparkSession, root: str) -> DataFrame:
    return TF.list_totals(active_voters(spark, root))


def door_list(spark: SparkSession, root: str) -> DataFrame:
    return TF.door_list(voters(spark, root))


def walk_list(spark: SparkSession, root: str) -> DataFrame:
    return TF.walk_list(active_voters(spark, root))


# Reference SQL (DuckDB, over a view named voter_rows) used by the tests.
PRECINCT_HOUSEHOLD_COUNTS_SQL = r"""
WITH b AS (
    SELECT
        CASE WHEN precinct IS NULL OR lower(trim(precinct)) IN ('nan', 'none') THEN '' ELSE trim(precinct) END AS precinct,
        CASE WHEN house_number IS NULL OR lower(trim(house_number)) IN ('nan', 'none') THEN '' ELSE trim(house_number) END AS h,
        CASE WHEN street_name IS NULL OR lower(trim(street_name)) IN ('nan', 'none') THEN '' ELSE trim(street_name) END AS s,
        CASE WHEN apartment_number IS NULL OR lower(trim(apartment_number)) IN ('nan', 'none') THEN '' ELSE trim(apartment_number) END AS u
    FROM voter_rows
    WHERE upper(trim(coalesce(voter_status, ''))) = 'A'
), l AS (
    SELECT precinct,
        CASE WHEN u <> '' THEN trim(concat_ws(' ', nullif(h, ''), nullif(s, '')) || ' Apt ' || u)
             ELSE concat_ws(' ', nullif(h, ''), nullif(s, '')) END AS line
    FROM b
), per AS (
    SELECT precinct, count(*) AS individuals, count(DISTINCT line) AS households FROM l GROUP BY 1
)
SELECT precinct, individuals, households FROM per
UNION ALL
SELECT 'TOTAL', cast(coalesce(sum(individuals), 0) AS BIGINT), cast(coalesce(sum(households), 0) AS BIGINT) FROM per
"""


def _blank_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR lower(trim({c})) IN ('nan', 'none') THEN '' ELSE trim({c}) END"


_ADDRESS_LINE_SQL = (
    f"CASE WHEN {_blank_sql('apartment_number')} <> '' THEN trim(concat_ws(' ', "
    f"nullif({_blank_sql('house_number')}, ''), nullif({_blank_sql('street_name')}, '')) || ' Apt ' || "
    f"{_blank_sql('apartment_number')}) ELSE concat_ws(' ', nullif({_blank_sql('house_number')}, ''), "
    f"nullif({_blank_sql('street_name')}, '')) END")

_DOOR_TURFS_SQL = rf"""
WITH d AS (
    SELECT regexp_replace(trim(pa_id_number), '^(\d+)\.0+$', '\1') AS voter_id, hh_id, county, municipality, precinct,
        CASE WHEN coalesce(trim(hh_id), '') <> '' THEN trim(hh_id) ELSE {_ADDRESS_LINE_SQL} END AS door
    FROM voter_rows WHERE upper(trim(coalesce(voter_status, ''))) = 'A'
), n AS (
    SELECT door, row_number() OVER (ORDER BY door) AS door_no FROM (SELECT DISTINCT door FROM d)
), t AS (
    SELECT d.*, (door_no - 1) // 50 + 1 AS turf_no, printf('Turf_%03d', (door_no - 1) // 50 + 1) AS turf_id
    FROM d JOIN n USING (door)
)
"""

TURFS_BY_DOORS_SQL = _DOOR_TURFS_SQL + "SELECT voter_id, turf_id FROM t"

FIRST_TURFS_SQL = _DOOR_TURFS_SQL + "SELECT voter_id, turf_id FROM t WHERE turf_no <= 5"


def _first_four_sql(c: str) -> str:
    return (f"coalesce(array_to_string(list_slice(list_sort(list_distinct(list({_blank_sql(c)}) "
            f"FILTER (WHERE {_blank_sql(c)} <> ''))), 1, 4), ', '), '') AS {c.replace('county', 'counties').replace('municipality', 'municipalities').replace('precinct', 'precincts')}")


TURF_SUMMARY_SQL = _DOOR_TURFS_SQL + f"""
SELECT turf_id, count(*) AS voters,
    count(DISTINCT nullif(coalesce(trim(hh_id), ''), '')) + count(*) FILTER (WHERE coalesce(trim(hh_id), '') = '') AS households,
    {_first_four_sql('county')}, {_first_four_sql('municipality')}, {_first_four_sql('precinct')}
FROM t GROUP BY turf_id
"""
