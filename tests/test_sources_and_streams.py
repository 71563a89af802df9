"""Shard union, table rewrites and the streaming results table."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from doorknock.operators import canvass as C
from doorknock.sources.tables import union_shards
from doorknock.sources.writers import write_table
from doorknock.streaming.results import run_results_stream


def test_union_shards_by_name_with_type_conflicts(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    spark.createDataFrame([("1", "12", "a@x.org")], "pa_id_number string, house_number string, email string") \
        .write.parquet(f"{folder}/s1")
    spark.createDataFrame([(34, "2")], "house_number bigint, pa_id_number string").write.parquet(f"{folder}/s2")
    spark.createDataFrame([("3", 7175550123.0)], "pa_id_number string, mobile double").write.parquet(f"{folder}/s3")
    df = union_shards(spark, [f"{folder}/s1", f"{folder}/s2", f"{folder}/s3"])
    got = sorted((r["pa_id_number"], r["house_number"], r["email"]) for r in df.collect())
    assert got == [("1", "12", "a@x.org"), ("2", "34", None), ("3", None, None)]
    assert dict(df.dtypes)["house_number"] == "string"


def test_write_table_replaces_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    write_table(spark.range(10).withColumn("g", F.col("id") % 3), path, ["g"])
    back = write_table(spark.range(4).withColumn("g", F.col("id") % 2), path, ["g"])
    assert sorted(r["id"] for r in back.collect()) == [0, 1, 2, 3]


def test_stream_restart_equals_batch(spark, sf01):
    source = tempfile.mkdtemp(prefix="marks-")
    lines = pq.read_table(os.path.join(sf01, "street_marks.parquet"))
    # Files arrive out of upload order: the second half of the table first.
    half = lines.num_rows // 2
    pq.write_table(lines.slice(half), os.path.join(source, "part-1.parquet"))
    table_dir = os.path.join(tempfile.mkdtemp(prefix="stream-"), "street")
    first = run_results_stream(spark, source, table_dir, "street").count()
    assert first > 0
    pq.write_table(lines.slice(0, half), os.path.join(source, "part-0.parquet"))
    # A restart resumes from the checkpoint and only reads the new file.
    streamed = run_results_stream(spark, source, table_dir, "street")
    again = run_results_stream(spark, source, table_dir, "street")
    batch = C.latest_street_results(spark.read.parquet(os.path.join(sf01, "street_marks.parquet")))
    key = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == key
    assert sorted(tuple(r) for r in again.collect()) == key


def test_reading_starts_from_the_newest_complete_merge(spark, sf01):
    source, table_dir = tempfile.mkdtemp(prefix="marks-"), tempfile.mkdtemp(prefix="stream-")
    lines = pq.read_table(os.path.join(sf01, "street_marks.parquet"))
    for i in range(5):
        pq.write_table(lines.slice(i * 400, 400), os.path.join(source, f"{i}.parquet"))
    got = run_results_stream(spark, source, table_dir, "street", max_files=1, merge_every=2)
    want = sorted(map(str, C.latest_street_results(spark.read.parquet(source)).collect()))
    assert sorted(map(str, got.collect())) == want
    read = {path.split("/")[-2] for path in got.inputFiles()}
    assert read == {"upto=3", "batch=4"}
    # A merge that stopped part way has no success marker: the one before it serves.
    os.remove(f"{table_dir}/merged/upto=3/_SUCCESS")
    again = run_results_stream(spark, source, table_dir, "street")
    assert {path.split("/")[-2] for path in again.inputFiles()} == {"upto=1", "batch=2", "batch=3", "batch=4"}
    assert sorted(map(str, again.collect())) == want


def test_state_headers_and_manifest(spark):
    import json

    from pyspark.sql import Row

    from doorknock.operators.canonical import canonical_voters
    from doorknock.sources.tables import read_manifest

    folder = tempfile.mkdtemp(prefix="manifest-")
    # Made-up voters with the state's own headers, spread over three shards:
    # one lacks Email, one reorders columns, one stores House Number as a number.
    spark.createDataFrame([Row(**{"PA ID Number": "007.00", "VoterStatus": " a ", "FirstName": "ann",
                                  "LastName": "LEE", "Cell": "717.555.0101", "Email": "a@example.org"})]) \
        .write.parquet(f"{folder}/detail/0.parquet")
    spark.createDataFrame([Row(**{"VoterStatus": "I", "PA ID Number": "8", "LastName": "KIM",
                                  "FirstName": "bob", "Cell": "nan"})]) \
        .write.parquet(f"{folder}/detail/1.parquet")
    spark.createDataFrame([Row(**{"PA ID Number": "9", "VoterStatus": "A", "House Number": 12,
                                  "Mobile": 7175550102.0})]).write.parquet(f"{folder}/detail/2.parquet")
    manifest = {"detail": {"shards": [{"key": f"detail/{i}.parquet"} for i in range(3)]},
                "index": {"shards": [{"key": "detail/0.parquet"}]}}
    with open(f"{folder}/manifest.json", "w") as fh:
        json.dump(manifest, fh)
    v = read_manifest(spark, f"{folder}/manifest.json", "detail")
    assert {"pa_id_number", "voter_status", "first_name", "last_name", "mobile", "email"} <= set(v.columns)
    got = sorted((r["voter_id"], r["status"], r["has_mobile"], r["has_email"])
                 for r in canonical_voters(v).collect())
    assert got == [("007", "A", True, True), ("8", "I", False, False), ("9", "A", True, False)]
    assert read_manifest(spark, f"{folder}/manifest.json", "index").count() == 1


def test_result_sheets_from_csv(spark):
    from doorknock.sources.sheets import read_result_sheets

    folder = tempfile.mkdtemp(prefix="sheets-")
    # Made-up result sheets: loose headers, a quoted multi-line note, a blank ID.
    with open(f"{folder}/week1.csv", "w") as fh:
        fh.write('Voter ID,F,A,U,Not Home,Yard Sign,Comments\n'
                 '001,X,,,,,"call back\nafter 5"\n'
                 '002,,yes,,,,\n'
                 ',X,,,,,\n'
                 '001,,,,x,,\n')
    lines = read_result_sheets(spark, folder, "street")
    rows = sorted(((r["pa_id_number"] or ""), r["line_no"]) for r in lines.collect())
    assert rows == [("", 4), ("001", 2), ("001", 5), ("002", 3)]
    latest = {r["voter_id"]: r for r in C.latest_street_results(lines).collect()}
    assert set(latest) == {"001", "002"}
    assert latest["001"]["not_home"] == "X" and latest["001"]["f"] == ""
    assert latest["002"]["a"] == "X"

    with open(f"{folder}/../walk-{os.path.basename(folder)}.csv", "w") as fh:
        fh.write('PA ID,Contact,Outcome,Support,Followup,Notes\n001,y,NOT HOME ,,T,\n')
    walk = C.latest_walk_results(read_result_sheets(spark, f"{folder}/../walk-{os.path.basename(folder)}.csv", "walk"))
    r = walk.first()
    assert (r["voter_id"], r["contacted"], r["result"], r["follow_up"]) == ("001", "X", "Not Home", "X")


def test_folder_of_conflicting_shards(spark):
    from doorknock.sources.tables import voter_shards

    root = tempfile.mkdtemp(prefix="tables-")
    folder = os.path.join(root, "voter_rows.parquet")
    os.makedirs(folder)
    # Made-up records: the same column stored as text in one shard, as a number in another.
    import pyarrow as pa
    pq.write_table(pa.table({"pa_id_number": ["1"], "house_number": ["12B"]}), os.path.join(folder, "a.parquet"))
    pq.write_table(pa.table({"pa_id_number": ["2"], "house_number": pa.array([34], pa.int64())}),
                   os.path.join(folder, "b.parquet"))
    got = sorted((r["pa_id_number"], r["house_number"]) for r in voter_shards(spark, root).collect())
    assert got == [("1", "12B"), ("2", "34")]


def test_sheets_with_different_column_orders(spark):
    from doorknock.sources.sheets import read_result_sheets

    folder = tempfile.mkdtemp(prefix="sheets-")
    # Made-up result sheets.
    for name, text in (("a.csv", "Voter ID,F,NH\n001,X,\n"), ("week 2.csv", "Not Home,PA ID Number,F\nX,002,\n")):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    lines = C.latest_street_results(read_result_sheets(spark, folder, "street"))
    assert {(r["voter_id"], r["f"], r["not_home"]) for r in lines.collect()} == {("001", "X", ""), ("002", "", "X")}


def test_first_filled_header_alternative_wins(spark):
    from doorknock.sources.headers import resolve_headers

    table = spark.createDataFrame([("", "7"), ("5", "6"), (None, ""), (" ", None)], "a string, b string")
    got = resolve_headers(table, {"id": ["a", "b"]}).collect()
    assert [r["id"] for r in got] == ["7", "5", "", " "]


def test_results_tables_of_two_folders_and_a_restart(spark, data_root):
    from doorknock.plans import canvass

    roots = [os.path.join(data_root, f) for f in ("sf0.001", "sf0.01")]
    for stream, ingest in ((canvass.street_results_stream, canvass.ingest_street_results),
                           (canvass.walk_results_stream, canvass.ingest_walk_results)):
        # Both folders are written before either is read; then the first stream starts again.
        streamed = [stream(spark, root) for root in roots]
        written = [ingest(spark, root) for root in roots]
        streamed.append(stream(spark, roots[0]))
        for got, want in zip(streamed, written + written[:1]):
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_lasting_folder_does_not_depend_on_the_session(spark):
    from doorknock.session import lasting_dir

    first, second = spark.newSession(), spark.newSession()
    assert lasting_dir(first, "t", "/a") == lasting_dir(second, "t", "/a") != lasting_dir(second, "t", "/b")


def test_two_headers_for_one_field(spark):
    """Made-up voters whose values stand under one of two headers."""
    from doorknock.sources.headers import resolve_headers, voter_fields

    df = spark.createDataFrame([("1", "nan", "717", " ", "1/2/1990"), ("2", "555", None, "3/4/1980", None), ("3", " ", "None", None, None)],
                               "`VOTER-ID` string, Mobile string, `Cell  Phone` string, DOB string, `Voter Birth Date` string")
    got = resolve_headers(df, voter_fields(df.columns)).select("pa_id_number", "mobile", "dob").collect()
    assert [tuple(r)[1:] for r in got[:2]] == [("717", "1/2/1990"), ("555", "3/4/1980")]
    assert (got[2]["mobile"] or "").strip() in ("", "None") and got[2]["dob"] is None


def test_import_of_sheets_with_other_headers(spark):
    """Made-up sheets: columns in another order, one without voter IDs, one with its header only."""
    from doorknock.plans.canvass import import_street_sheets
    from doorknock.session import shared_dir, source_key

    folder = tempfile.mkdtemp(prefix="sheets-")
    sheets = {"uploaded_at=2026-10-02 08%3A00%3A00/upload_id=5/a.csv": 'Notes,NH,Voter ID\n"late, ""very""\nlate",x,7\nN/A,,8.0\n',
              "uploaded_at=2026-10-01 08%3A00%3A00/upload_id=9/b.csv": "pa id number,f,Note\n7,X,early\n9,X,é\n",
              "upload_id=1/c.csv": "Name,F\nann,X\n", "upload_id=2/d.csv": "PA ID Number,F\n"}
    for name, text in sheets.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    got = {r["voter_id"]: (r["f"], r["not_home"], r["notes"]) for r in import_street_sheets(spark, folder).collect()}
    assert got == {"7": ("", "X", 'late, "very"\nlate'), "8": ("", "", ""), "9": ("X", "", "é")}
    out = shared_dir(spark, "street_sheets", source_key(folder))
    assert spark.read.text(f"{out}/template").collect()[0][0] == "PA ID Number,F,A,U,NH,Yard Sign,Notes"
    lacking = spark.read.option("header", "true").csv(f"{out}/without_voter_id").collect()
    assert [(r["file"].endswith("c.csv"), r["header"]) for r in lacking] == [(True, "Name,F")]
