"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); nodes of one component share the root.

    Each round points every node at its smallest neighbour and merges the two.
    Node ids are hashes, so the number of nodes falls by a constant factor a
    round whatever the shape of the graph.  Only per-node minimums are
    aggregated, so a node with very many links costs no more than its rows."""
    spark = staging.spark
    merged: DataFrame | None = None
    while True:
        both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a"))
        step = staging.keep(both.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        if step.isEmpty():
            return merged if merged is not None else spark.createDataFrame([], "node long, root long")
        at = step.select(F.col("node").alias("_n"), F.col("root").alias("_r"))
        contracted = (edges.join(at, edges["a"] == at["_n"]).select(F.col("_r").alias("a"), "b")
                      .join(at, F.col("b") == at["_n"]).select("a", F.col("_r").alias("b"))
                      .where("a != b").distinct())
        if merged is None:
            merged = step
        else:
            merged = staging.keep(merged.join(at, merged["root"] == at["_n"], "left")
                                  .select("node", F.coalesce("_r", "root").alias("root")))
        edges = staging.keep(contracted)
