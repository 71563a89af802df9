"""Mix the sources of a corpus to target weights by repeating documents.

Each source gets a mean repetition rate; each document draws its own count
from a Poisson distribution with that mean, by inverting the distribution at a
number hashed from the seed and its doc_id.  The draw needs no coordination,
comes out the same after a lost task, and meets the weights in expectation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging


def _unit(*values: Column) -> Column:
    """A number in [0, 1) hashed from the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0 ** -53)


def _poisson_table(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until further counts are out of reach."""
    start = F.struct((-rate).alias("log"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("table"))
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, state["log"]).otherwise(state["log"] + F.log(rate) - F.log(k.cast("double")))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(state["table"], total).alias("table"))
    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda state: state["table"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0,
                     temper: float = 0.7) -> DataFrame:
    """(source, documents, rate): how often a document of each source is wanted on average.

    ``weights`` (source, weight) gives the wanted shares; a source without a
    row or with a weight of zero or less is left out.  Without ``weights``, a
    source weighs its number of documents to the power ``temper``, which lifts
    small sources.  The mix has ``size`` times as many documents as ``docs``
    on average.  Documents without a source are a source of their own."""
    counted = docs.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        weighed = counted.withColumn("weight", F.pow("documents", F.lit(temper)))
    else:
        wanted = weights.where("weight > 0").groupBy(F.col("source").alias("_s")).agg(F.sum("weight").alias("weight"))
        weighed = counted.join(wanted, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    whole = weighed.agg(F.sum("weight").alias("all_weight"))
    everything = counted.agg(F.sum("documents").alias("all_documents"))
    return (weighed.join(F.broadcast(whole)).join(F.broadcast(everything))
            .select("source", "documents",
                    (F.col("weight") / F.col("all_weight") * F.col("all_documents") * size / F.col("documents")).alias("rate")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, temper: float = 0.7,
                seed: int = 1, copy_column: str | None = "copy") -> DataFrame:
    """``docs`` (doc_id, source, ...) with each row repeated by its Poisson count, in shuffled order.

    All columns are kept; ``copy_column`` numbers the copies of a row from 1
    and replaces a column of that name (None: no such column).  Rows with equal
    doc_id get equal counts.  See :func:`repetition_rates` for the weights.  An
    empty table stays empty."""
    rates = Staging(docs.sparkSession).keep(
        repetition_rates(docs, weights, size, temper)
        .select(F.col("source").alias("of"), _poisson_table(F.col("rate")).alias("table")))
    drawn = _unit(F.lit(seed), F.col("row.doc_id"))
    copies = F.size(F.filter("table", lambda p: p < drawn))
    mixed = (docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
             .join(rates, F.col("row.source").eqNullSafe(F.col("of")))
             .select("row", copies.alias("copies")).where("copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
             .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy"))
             .repartition("place").sortWithinPartitions("place"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != copy_column]
    return mixed.select(*kept, *([F.col("copy").alias(copy_column)] if copy_column else []))
