"""From raw documents to sharded training data.

Each stage takes (spark, docs, table_folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorknock.llm import jobs
from doorknock.llm.staging import Staging
from doorknock.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_duplicates", jobs.without_near_duplicates),
    ("decontamination", jobs.without_benchmark),
    ("mixing", jobs.mixed),
    ("sharding", jobs.sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return the shard manifest."""
    staging = Staging(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir))
        if previous is not None:
            staging.release(previous)
        previous = docs
    return docs
