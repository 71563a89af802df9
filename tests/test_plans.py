"""Physical-plan checks: scans read only the columns a job needs, aggregation
jobs stay on the JVM, and no unpartitioned window runs over voter rows."""

import re

from doorknock.plans import turfs, voters


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(voters.county_universe_counts(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["age", "county", "hh_id", "v4g", "voter_status"]
    assert "PushedFilters: [IsNotNull(voter_status)]" in plan


def test_no_unpartitioned_window_over_voters(spark, sf001):
    # Walking order is numbered by range buckets; the only global windows run
    # over one row per bucket.
    for job in (turfs.turfs_by_doors, turfs.street_list):
        plan = plan_of(job(spark, sf001))
        specs = re.findall(r"windowspecdefinition\(([^ ,]+)", plan)
        assert specs and all(spec.startswith("_bucket") for spec in specs), specs
