"""County figures kept by the stream, held against the follow-up flags of the whole tables."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doorknock.plans import canvass
from doorknock.plans.voters import active_voters
from doorknock.streaming.dashboard import MEASURES, dashboard, start_dashboard


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_in_any_order_and_restarts(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    people = active_voters(spark, root).select("voter_id", "county")
    table_dir, sources = tempfile.mkdtemp(prefix="dashboard-"), []
    parts = {}
    for kind in ("street_marks", "walk_marks"):
        sources.append(tempfile.mkdtemp(prefix="marks-"))
        lines = pq.read_table(os.path.join(root, f"{kind}.parquet"))
        order = random.Random(5).sample(range(lines.num_rows), lines.num_rows)
        # Three parts of shuffled lines; the last repeats some that came before.
        cuts = [order[0::3], order[1::3], order[2::3] + order[:50]]
        parts[sources[-1]] = [lines.take(cut) for cut in cuts]
    for arrived in range(3):
        for source, tables in parts.items():
            pq.write_table(tables[arrived], os.path.join(source, f"{arrived}.parquet"))
        start_dashboard(people, *sources, table_dir, max_files=1).awaitTermination()
    got = {r["county"]: tuple(r)[1:] for r in dashboard(people, table_dir).collect()}

    flagged = canvass.voters_with_results(spark, root)
    want = flagged.groupBy("county").agg(F.count("*"), *[F.count_if(f"is_{m}") for m in MEASURES])
    assert got == {r["county"]: tuple(r)[1:] for r in want.collect()}
    assert sum(row[1] for row in got.values()) > 0


def test_later_lines_take_back_what_earlier_ones_counted(spark):
    """Made-up lines: a strong supporter becomes undecided; the older line arrives last for another voter."""
    people = spark.createDataFrame([("1", "York"), ("1", "York"), ("2", None), ("3", "Adams")], "voter_id string, county string")
    street, walk, table_dir = (tempfile.mkdtemp(prefix=f"{n}-") for n in ("street", "walk", "dashboard"))
    fields = "pa_id_number string, support_level string, upload_id long, line_no long, uploaded_at timestamp"

    def arrive(folder, *rows):
        day = F.make_timestamp(F.lit(2026), F.lit(10), F.col("upload_id").cast("int"), F.lit(0), F.lit(0), F.lit(0))
        spark.createDataFrame([(*row, 1, None) for row in rows], fields).withColumn("uploaded_at", day).write.mode("append").parquet(folder)
        if len(os.listdir(street)):
            start_dashboard(people, street, walk, table_dir).awaitTermination()
        return {r["county"]: (r["voters"], r["contacted"], r["strong"], r["undecided"]) for r in dashboard(people, table_dir).collect()}

    assert arrive(walk, ("1", "Strong", 1), ("2", "Undecided", 3)) == {"York": (2, 0, 0, 0), None: (1, 0, 0, 0), "Adams": (1, 0, 0, 0)}
    assert arrive(street, ("9", None, 1)) == {"York": (2, 2, 2, 0), None: (1, 1, 0, 1), "Adams": (1, 0, 0, 0)}
    assert arrive(walk, ("1", "undecided", 2), ("2", "Strong", 2)) == {"York": (2, 2, 0, 2), None: (1, 1, 0, 1), "Adams": (1, 0, 0, 0)}


def test_merged_lines_and_no_python_per_voter(spark):
    """Made-up lines, one file a batch: merging the kept lines changes no figure, and no voter needs a Python call."""
    people = spark.createDataFrame([(str(i), "York") for i in range(40)], "voter_id string, county string")
    street, walk, table_dir = (tempfile.mkdtemp(prefix=f"{n}-") for n in ("street", "walk", "dashboard"))
    line = "pa_id_number string, support_level string, upload_id long, line_no long, uploaded_at timestamp"
    day = F.make_timestamp(F.lit(2026), F.lit(10), F.col("upload_id").cast("int"), F.lit(0), F.lit(0), F.lit(0))
    for upload in (1, 4, 2, 5, 3):
        level = "Strong" if upload % 2 else "Undecided"
        lines = spark.createDataFrame([(str(i), level, upload, i, None) for i in range(upload * 8)], line)
        lines.withColumn("uploaded_at", day).coalesce(1).write.mode("append").parquet(walk)
    spark.createDataFrame([], line).write.mode("append").parquet(street)
    query = start_dashboard(people, street, walk, table_dir, max_files=1, merge_every=2)
    query.awaitTermination()
    plan = query._jsq.explainInternal(True)
    assert "Python" not in plan and "Pandas" not in plan
    assert os.path.exists(os.path.join(table_dir, "merged", "upto=1", "_SUCCESS"))
    [row] = dashboard(people, table_dir).collect()
    assert (row["voters"], row["contacted"], row["strong"], row["undecided"]) == (40, 40, 40, 0)
