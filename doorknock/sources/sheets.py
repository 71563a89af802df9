"""Uploaded result sheets read from CSV.

A sheet is a CSV file with a header, every value read as text.  Headers are
matched loosely (``NH`` or ``Not Home``; ``Yard Sign``, ``Sign`` or ``Yard``;
``Contact`` or ``C``; ...) and may stand in any order.  All sheets are read
together, whatever their headers: each file's first record says where its
lines hold which field.  Each file is one upload, read whole by one task
(notes may run over several lines), and ``line_no`` is the record's place in
the file (the header is 1).  ``upload_id`` and ``uploaded_at`` come from
folders such as ``upload_id=17`` in the path; without them they are a hash of
the path and the time at which the file was last changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.functions.text import blank
from doorknock.session import cut_lineage
from doorknock.sources.headers import STREET_SHEET_HEADERS, WALK_SHEET_HEADERS, header_key
from doorknock.sources.writers import CSV_OPTIONS, write_csv

# Cells that spreadsheets fill in for a missing value.
EMPTY_CELLS = ("N/A", "n/a", "NA", "NULL", "null")
STREET_TEMPLATE = ["PA ID Number", "F", "A", "U", "NH", "Yard Sign", "Notes"]


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, modified, cells) of every record at ``path``, headers included."""
    reader = spark.read.option("recursiveFileLookup", "true")
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n"))
    headers = lines.groupBy("file").agg(F.min_by("value", "n").alias("header"))
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    raw = (reader.options(**CSV_OPTIONS | {"header": "false"}).option("multiLine", "true")
           .schema(", ".join(f"{c} string" for c in cells)).csv(path))
    # Written once: numbers given while reading must not change between the uses below.
    return cut_lineage(raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"),
                                  F.col("_metadata.file_modification_time").alias("modified"), F.array(*cells).alias("cells")))


def _headers(records: DataFrame, fields: dict) -> DataFrame:
    """One row per file: the place of its header and, for each field, the columns that hold it."""
    heads = records.groupBy("file").agg(F.min("place").alias("first"), F.min_by("cells", "place").alias("header"))
    keys = F.transform("header", lambda h: F.regexp_replace(F.lower(F.coalesce(h, F.lit(""))), "[^0-9a-z]", ""))

    def columns(accepted: list[str]) -> Column:
        names = F.array(*map(F.lit, dict.fromkeys(map(header_key, accepted))))
        places = F.sequence(F.lit(0), F.size("keys") - 1)
        return F.flatten(F.transform(names, lambda name: F.filter(places, lambda i: F.get("keys", i) == name)))
    return heads.withColumn("keys", keys).select(
        F.col("file").alias("_file"), "first", *(columns(accepted).alias(f"in_{f}") for f, accepted in fields.items()))


def _fields(kind: str) -> dict:
    return STREET_SHEET_HEADERS if kind == "street" else WALK_SHEET_HEADERS


def read_result_sheets(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Lines of all street-list (``kind='street'``) or walk-sheet result files
    under ``path`` in the layout the results jobs read.  A field that a sheet
    lacks is NULL; where two columns hold one field, the first filled one counts."""
    records = _records(spark, path)
    heads = _headers(records, _fields(kind))

    def value(field: str) -> Column:
        cells = F.transform(f"in_{field}", lambda i: F.get("cells", i))
        filled = F.filter(cells, lambda c: (blank(c) != "") & ~c.isin(*EMPTY_CELLS))
        return F.get(filled, 0).alias(field)

    def from_path(name: str, kind: str) -> Column:
        # Folder names are escaped once for the folder and once more in the path.
        return F.url_decode(F.url_decode(F.regexp_extract("file", f"/{name}=([^/]+)/", 1))).try_cast(kind)
    return (records.join(heads, F.col("file") == F.col("_file")).where("place > first").select(
        F.coalesce(from_path("upload_id", "bigint"), F.xxhash64("file")).alias("upload_id"),
        (F.col("place") - F.col("first") + 1).alias("line_no"),
        F.coalesce(from_path("uploaded_at", "timestamp"), "modified").alias("uploaded_at"),
        *map(value, _fields(kind))))


def sheets_without_voter_id(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """(file, header) of the sheets under ``path`` whose lines cannot be matched to voters."""
    records = _records(spark, path)
    lacking = _headers(records, _fields(kind)).where(F.size("in_pa_id_number") == 0)
    return records.join(lacking, (F.col("file") == F.col("_file")) & (F.col("place") == F.col("first"))).select(
        "file", F.array_join("cells", ",").alias("header"))


def write_street_template(spark: SparkSession, path: str) -> None:
    """An empty street sheet to fill in: its header line only."""
    write_csv(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in STREET_TEMPLATE)).coalesce(1), path)
