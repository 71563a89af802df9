"""Reading the input tables.

Every job takes the folder that holds the tables (one Parquet dataset per
table, named ``<table>.parquet``) and reads only what it needs; Spark prunes
the columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.sources.headers import resolve_headers, voter_fields


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name from the table folder."""
    return spark.read.parquet(table_path(root, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file, on whichever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return bool(found) and len(found) == 1 and found[0].isFile()


def _mergeable(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """The shards in groups whose schemas merge.

    Spark reads the footers of a group in one distributed job.  Where two
    shards disagree on a type, the group is halved until its parts agree, so a
    change of types between two releases costs a few such jobs."""
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*paths)]
    except Exception as error:  # schema conflict between shards
        if not isinstance(error, AnalysisException) and "merge" not in str(error).lower():
            raise
        if len(paths) == 1:
            # A folder is split into its files, which Spark lists on any file system.
            paths = sorted(spark.read.parquet(paths[0]).inputFiles())
            if len(paths) == 1:
                raise
    half = len(paths) // 2
    return _mergeable(spark, paths[:half]) + _mergeable(spark, paths[half:])


def union_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Combine Parquet shards by column name.

    Shards may lack columns (read as NULL) or disagree on a column's type;
    such a column is read as text from every shard."""
    paths = list(paths)
    if not paths:
        raise ValueError("no shards to read")
    if len(paths) == 1 and is_file(spark, paths[0]):
        # One file has one schema: nothing to merge.
        return spark.read.parquet(paths[0])
    frames = _mergeable(spark, paths)
    types: dict[str, set] = {}
    for field in chain.from_iterable(df.schema.fields for df in frames):
        types.setdefault(field.name, set()).add(field.dataType.simpleString())
    frames = [df.select([F.col(f"`{c}`").cast("string").alias(c) if len(types[c]) > 1 else F.col(f"`{c}`") for c in df.columns])
              for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _resolved(df: DataFrame) -> DataFrame:
    return resolve_headers(df, voter_fields(df.columns))


def voter_shards(spark: SparkSession, root: str) -> DataFrame:
    """All voter-file records: every shard under the voter table's path, with
    the state's headers resolved to the field names the jobs use."""
    path = table_path(root, "voter_rows")
    return _resolved(union_shards(spark, [path]))


def read_manifest(spark: SparkSession, manifest_path: str, tier: str) -> DataFrame:
    """Voter records of one tier (``index`` or ``detail``) of a shard manifest:
    a JSON object ``{tier: {"shards": [{"key": "<relative path>"}, ...]}}``.

    The manifest is metadata (one entry per shard); its keys are read on the
    driver and the shards are scanned by Spark like any other table."""
    manifest = spark.read.option("multiLine", "true").json(manifest_path)
    keys = [row["key"] for row in manifest.select(F.explode(f"`{tier}`.shards").alias("s"))
            .select("s.key").collect()]
    base = os.path.dirname(manifest_path)
    paths = [k if "://" in k or k.startswith("/") else os.path.join(base, k) for k in keys]
    return _resolved(union_shards(spark, paths))
