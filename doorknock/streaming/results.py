"""Continuously maintained canvass results tables.

Result-sheet lines arrive as files.  A Structured Streaming query reads them
as they land; each micro-batch is cleaned and reduced to one line per voter
(the latest by uploaded_at, upload_id, line_no) and written under its batch
id to the table's change folder.  The table is the same reduction over the
change folders.  Every so many batches all lines up to then are merged into one
copy, so that reading does not slow down with the number of batches; readers
use the newest copy that is complete, and the change folders after it.

Why this survives restarts and late files without a transactional table
format: keeping "the latest line" is a maximum, which is associative,
commutative and idempotent.  A batch replayed after a crash adds the
same rows again, which changes nothing; a line that arrives weeks late competes on
(uploaded_at, upload_id, line_no) like any other and can never displace a
later one.  The query's checkpoint records which files were processed, so a
restarted query resumes where it stopped.  A merge that stops part way leaves
a copy without its success marker, which nobody reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.operators import canvass as C
from doorknock.sources.tables import is_file

LINE_ORDER = ["uploaded_at", "upload_id", "line_no"]
MERGE_EVERY = 20  # batches between two merged copies of a results table


def folder_numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers behind the ``=`` of the complete table folders that ``pattern`` matches, ascending."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(pattern, "_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def line_files(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_file(spark, path):
        return reader.parquet(path)
    # A single file: watch it through a pattern rooted at its folder.
    return reader.option("basePath", os.path.dirname(path)).parquet(path + "*")


def _latest(lines: DataFrame, fields: list[str]) -> DataFrame:
    best = lines.groupBy("voter_id").agg(F.max(F.struct(*LINE_ORDER, *fields)).alias("_line"))
    return best.select("voter_id", "_line.*")


def line_folders(spark: SparkSession, table_dir: str, until: int | None = None) -> list[str]:
    """The folders that hold all lines kept so far, or those up to batch ``until``: the newest merged copy and the batches after it."""
    def upto(numbers):
        return [n for n in numbers if until is None or n <= until]

    merged = upto(folder_numbers(spark, f"{table_dir}/merged/upto=*"))[-1:]
    batches = [n for n in upto(folder_numbers(spark, f"{table_dir}/changes/batch=*")) if not merged or n > merged[0]]
    return [f"{table_dir}/merged/upto={n}" for n in merged] + [f"{table_dir}/changes/batch={n}" for n in batches]


def _current_lines(spark: SparkSession, table_dir: str, fields: list[str], until: int | None = None) -> DataFrame | None:
    """The latest line per voter over all batches, or those up to ``until``; None before the first batch."""
    paths = line_folders(spark, table_dir, until)
    return _latest(spark.read.parquet(*paths), fields) if paths else None


def results_table(spark: SparkSession, table_dir: str, fields: list[str]) -> DataFrame:
    """The maintained table: the latest line per voter over all change folders."""
    lines = _current_lines(spark, table_dir, fields)
    if lines is None:
        schema = ", ".join(["voter_id string", *[f"{f} string" for f in fields], "uploaded_at timestamp"])
        return spark.createDataFrame([], schema)
    return lines.select("voter_id", *fields, "uploaded_at")


def start_results_stream(spark: SparkSession, source_path: str, table_dir: str, kind: str,
                         trigger: dict | None = None, max_files: int | None = None,
                         merge_every: int = MERGE_EVERY):
    """Start the query that keeps ``table_dir`` up to date from ``source_path``.

    ``kind`` is ``street`` or ``walk``.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is there and stop)."""
    clean = C.clean_street_lines if kind == "street" else C.clean_walk_lines
    fields = C.STREET_FIELDS if kind == "street" else C.WALK_FIELDS
    lines = clean(line_files(spark, source_path, max_files))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _latest(batch, fields).write.mode("append").parquet(f"{table_dir}/changes/batch={batch_id}")
        if batch_id % merge_every == merge_every - 1:
            current = _current_lines(spark, table_dir, fields, until=batch_id)
            current.write.mode("append").parquet(f"{table_dir}/merged/upto={batch_id}")

    writer = (lines.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", os.path.join(table_dir, "_checkpoint")))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_results_stream(spark: SparkSession, source_path: str, table_dir: str, kind: str,
                       max_files: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Process every line available now, then return the maintained table."""
    query = start_results_stream(spark, source_path, table_dir, kind, max_files=max_files, merge_every=merge_every)
    query.awaitTermination()
    fields = C.STREET_FIELDS if kind == "street" else C.WALK_FIELDS
    return results_table(spark, table_dir, fields)
