"""Spark session defaults and the shared work folder.

Jobs that write tables (the canonical voter table, the canvass results
tables, export folders) put them under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``, which every executor can
reach; it is read from the session.  Only when it is unset (a laptop, a test)
does :func:`shared_dir` create a private folder and register it as the
checkpoint folder, so ``DataFrame.checkpoint`` works the same way everywhere.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "doorknock", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, creating a private one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="doorknock-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (beside the checkpoint folder's files)."""
    root = spark.conf.get("doorknock.output.dir", None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "doorknock-tables")
    return os.path.join(root, *parts)


def source_key(source: str) -> str:
    """Folder name for the tables made from ``source``."""
    return hashlib.sha256(source.encode()).hexdigest()[:16]


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder for what is kept about ``source``, the same in every session with the same settings.

    The session's own checkpoint folder gets a new name each time, so this
    builds on the configured one."""
    root = (spark.conf.get("doorknock.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or shared_dir(spark))
    return os.path.join(root, name, source_key(source))


# Where cut_lineage wrote the tables it returned.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the shared checkpoint
    folder and return the table read back, so that retries and later stages
    see exactly the same rows (used before order-dependent numbering and for
    generated row ids).

    A written table rather than ``DataFrame.checkpoint``: the latter stores
    Java-serialised rows and computes its input twice (once to count, once
    to write), while Parquet is columnar and later reads prune columns."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "doorknock-lineage", uuid.uuid4().hex)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def delete_written(*tables: DataFrame) -> None:
    """Delete tables that :func:`cut_lineage` returned and nothing reads any more."""
    for df in tables:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
