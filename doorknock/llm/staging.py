"""Intermediate tables of one operator run.

An intermediate that several later steps read is written once to the shared
checkpoint folder, so a lost executor rereads it instead of recomputing the
whole plan.  Tables that only the operator itself reads are deleted when it
has finished with them; those behind a returned (lazy) DataFrame stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from doorknock.session import checkpoint_root


class Staging:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/text-{uuid.uuid4().hex}"
        self.made: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = f"{self.root}/{len(self.made)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = path
        return out

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`keep` of this object wrote and nothing reads any more."""
        jvm = self.spark._jvm
        for df in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.made.pop(id(df)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
