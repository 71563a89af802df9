"""Writing tables and export files.

Every writer replaces its target whole: Spark's file committer stages task
output and moves it into place only when the job commits, and ``overwrite``
clears the previous copy first, so running a job again (also after a stop
part way) leaves exactly one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "emptyValue": "", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The read uses the written schema, so partition values are not re-typed."""
    schema = df.schema
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(schema).parquet(path)
    return back.select(*[f.name for f in schema.fields])


# On a local disk, Hadoop's default file system keeps a checksum file beside every file and starts a
# process for each permission it sets: four of them for one small file, where the plain one needs one.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, many_files: bool = False) -> None:
    """UTF-8 CSV with a header; empty strings stay empty, quotes are doubled.

    ``many_files`` makes writing very many small files faster, without checksum files."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS, **(MANY_FILES if many_files else {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark, path: str, schema=None) -> DataFrame:
    """Read CSV written by :func:`write_csv` (all text unless a schema is given)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
