"""Files written by the export and ingest jobs."""

import glob
import os

from doorknock.plans import canvass, turfs, voters
from doorknock.session import shared_dir, source_key


def test_turf_packets_one_csv_per_turf(spark, sf001):
    rows = turfs.turf_packets_export(spark, sf001)
    packets = {r["packet"] for r in rows.select("packet").distinct().collect()}
    out = shared_dir(spark, "turf_packets", source_key(sf001)).replace("file:", "")
    folders = glob.glob(os.path.join(out, "packets", "packet=*"))
    assert {os.path.basename(f).split("=", 1)[1] for f in folders} == packets
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            header = fh.readline().strip().split(",")
        assert "turf_id" not in header and "voter_id" in header
    assert glob.glob(os.path.join(out, "summary", "*.csv"))


def test_summary_tables_one_folder_per_level(spark, sf001):
    voters.summary_tables_export(spark, sf001).collect()
    out = shared_dir(spark, "summary_tables", source_key(sf001)).replace("file:", "")
    levels = {os.path.basename(f).split("=", 1)[1] for f in glob.glob(os.path.join(out, "level=*"))}
    assert levels == {"State", "County", "USC", "STS", "STH"}


def test_canonical_table_partitioned_and_replaced_on_rerun(spark, sf001):
    first = voters.ingest_voter_file(spark, sf001).count()
    second = voters.ingest_voter_file(spark, sf001).count()
    out = shared_dir(spark, "canonical_voters", source_key(sf001)).replace("file:", "")
    written = spark.read.parquet(shared_dir(spark, "canonical_voters", source_key(sf001)))
    assert first == second == written.count()
    assert glob.glob(os.path.join(out, "county=*"))


def test_results_tables_replaced_on_rerun(spark, sf001):
    a = canvass.ingest_street_results(spark, sf001).count()
    b = canvass.ingest_street_results(spark, sf001).count()
    c = canvass.ingest_walk_results(spark, sf001).count()
    assert a == b == canvass.street_results(spark, sf001).count()
    assert c == canvass.walk_results(spark, sf001).count()


def test_turf_packets_are_single_files_without_checksum_files(spark, sf001):
    turfs.turf_packets_export(spark, sf001)
    out = shared_dir(spark, "turf_packets", source_key(sf001)).replace("file:", "")
    assert not glob.glob(os.path.join(out, "packets", "packet=*", ".*.crc"))
    assert len(glob.glob(os.path.join(out, "summary", "*.csv"))) == 1
