"""Order-dependent numbering and packing, exact and distributed.

Walking order, turf numbers and sheet numbers depend on the position of a
row in a sorted sequence.  A window over one partition key would sort a hot
key (a third of the voters in one precinct, say) in a single task.  Instead:

* :func:`rank_within` range-partitions the rows on (partition keys, order
  keys), numbers rows inside each range bucket while they stream out of the
  per-bucket sort, adds the sizes of the earlier buckets (a table with one
  row per bucket) and subtracts the position of the first row of each
  partition key.  A hot key simply spans several buckets.
* :func:`next_fit` packs ordered items into bins that hold ``capacity``
  units (a new bin starts when the open one is non-empty and the next item
  would overflow it).  Each bucket first computes, for every possible fill of
  the open bin on entry, how many bins it opens and the fill on exit; those
  small tables are chained in bucket order on the driver (one row per bucket,
  never the data), and a second pass labels the items.

Both cut lineage with a checkpoint after the range shuffle, so a lost
executor recomputes from the materialised buckets and every stage sees the
same bucket boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doorknock.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def bucketed(df: DataFrame, keys: list, buckets: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys`` with their bucket and
    1-based position inside it, materialised in the checkpoint folder."""
    cols = _as_cols(keys)
    # Range partitioning samples its input in a separate job; keep the input
    # so the sample and the shuffle do not both recompute it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(_buckets(df, buckets), *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS) + 1))
    out = cut_lineage(ranged)
    source.unpersist()
    return out


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list, name: str,
                buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its partition
    key, in ``order_cols`` order (ties broken arbitrarily but stably)."""
    ranged = bucketed(df, [*partition_cols, *order_cols], buckets)
    sizes = ranged.groupBy("_bucket").agg(F.max("_pos").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = (ranged.join(F.broadcast(offsets), "_bucket")
                .withColumn("_g", F.col("_pos") + F.col("_offset")))
    if not partition_cols:
        return numbered.withColumn(name, F.col("_g").cast("bigint")).drop("_bucket", "_pos", "_offset", "_g")
    first = numbered.groupBy(*partition_cols).agg(F.min("_g").alias("_first"))
    cond = None
    for c in partition_cols:
        term = numbered[c].eqNullSafe(first[c])
        cond = term if cond is None else cond & term
    joined = numbered.join(first, cond).select(numbered["*"], first["_first"])
    return (joined.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("bigint"))
            .drop("_bucket", "_pos", "_offset", "_g", "_first"))


def _transitions(sizes: np.ndarray, starts: np.ndarray, capacity: int):
    """For every entry fill 0..capacity: (bins opened, fill on exit).

    ``sizes`` are the items' sizes in an open bin, ``starts`` their sizes
    when they open a bin."""
    fill = np.arange(capacity + 1, dtype=np.int64)
    opened = np.zeros(capacity + 1, dtype=np.int64)
    for i, (x, y) in enumerate(zip(sizes, starts)):
        cut = (fill == 0) | (fill + x > capacity)
        opened += cut
        fill = np.minimum(np.where(cut, y, fill + x), capacity)
        if (fill == fill[0]).all():
            # Every entry state now continues identically.
            rest_open, rest_fill = _run(sizes[i + 1:], starts[i + 1:], capacity, 0, int(fill[0]))
            return opened + rest_open, np.full(capacity + 1, rest_fill, dtype=np.int64)
    return opened, fill


def _run(sizes, starts, capacity: int, count: int, fill: int, out=None):
    for j, (x, y) in enumerate(zip(sizes, starts)):
        if fill == 0 or fill + x > capacity:
            count += 1
            fill = int(y)
        else:
            fill = fill + int(x)
        fill = min(fill, capacity)
        if out is not None:
            out[j] = count
    return count, fill


_SUMMARY = T.StructType([
    T.StructField("_bucket", T.IntegerType()), T.StructField("first_part", T.StringType()),
    T.StructField("last_part", T.StringType()), T.StructField("multi", T.BooleanType()),
    T.StructField("opened", T.ArrayType(T.LongType())), T.StructField("exit", T.ArrayType(T.LongType())),
    T.StructField("last_count", T.LongType()), T.StructField("last_fill", T.LongType()),
])


def next_fit(df: DataFrame, partition_cols: list[str], order_cols: list, size_col: str,
             capacity: int, name: str, buckets: int | None = None,
             start_size_col: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based bin of each item within its partition key.

    Items are taken in ``order_cols`` order; an item joins the open bin
    unless the bin is non-empty and the item would take it over
    ``capacity``.  An item larger than ``capacity`` sits alone in its bin.
    ``start_size_col`` gives an item's size when it opens a bin, where that
    differs (a heading repeated at the top of each sheet, say)."""
    part = F.to_json(F.struct(*[F.col(c) for c in partition_cols])) if partition_cols else F.lit("")
    ranged = bucketed(df.withColumn("_part", part), ["_part", *order_cols], buckets)
    items = ranged.select("_bucket", "_pos", "_part", F.col(size_col).cast("bigint").alias("_size"),
                          F.col(start_size_col or size_col).cast("bigint").alias("_start"))

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        parts = pdf["_part"].to_numpy()
        sizes = pdf["_size"].to_numpy(dtype=np.int64)
        opening = pdf["_start"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        first_end = starts[1] if len(starts) > 1 else len(parts)
        opened, exit_fill = _transitions(sizes[:first_end], opening[:first_end], capacity)
        last_count, last_fill = _run(sizes[starts[-1]:], opening[starts[-1]:], capacity, 0, 0)
        return pd.DataFrame({
            "_bucket": [int(pdf["_bucket"].iloc[0])], "first_part": [parts[0]],
            "last_part": [parts[-1]], "multi": [len(starts) > 1],
            "opened": [opened.tolist()], "exit": [exit_fill.tolist()],
            "last_count": [last_count], "last_fill": [last_fill]})

    summary = items.groupBy("_bucket").applyInPandas(summarise, _SUMMARY)
    # One small row per bucket: chain them in bucket order.
    entries = []
    carry_part, carry_count, carry_fill = None, 0, 0
    for row in sorted(summary.collect(), key=lambda r: r["_bucket"]):
        if row["first_part"] == carry_part:
            count0, fill0 = carry_count, carry_fill
        else:
            count0, fill0 = 0, 0
        entries.append((row["_bucket"], count0, fill0))
        if row["multi"]:
            carry_part, carry_count, carry_fill = row["last_part"], row["last_count"], row["last_fill"]
        else:
            carry_part = row["first_part"]
            carry_count = count0 + row["opened"][fill0]
            carry_fill = row["exit"][fill0]
    spark = df.sparkSession
    entry_df = spark.createDataFrame(entries, "_bucket int, _count0 bigint, _fill0 bigint")

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        parts = pdf["_part"].to_numpy()
        sizes = pdf["_size"].to_numpy(dtype=np.int64)
        opening = pdf["_start"].to_numpy(dtype=np.int64)
        out = np.zeros(len(pdf), dtype=np.int64)
        starts = list(np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])) + [len(parts)]
        for k in range(len(starts) - 1):
            lo, hi = starts[k], starts[k + 1]
            count, fill = (int(pdf["_count0"].iloc[0]), int(pdf["_fill0"].iloc[0])) if k == 0 else (0, 0)
            seg = np.zeros(hi - lo, dtype=np.int64)
            _run(sizes[lo:hi], opening[lo:hi], capacity, count, fill, seg)
            out[lo:hi] = seg
        return pd.DataFrame({"_bucket": pdf["_bucket"].to_numpy(), "_pos": pdf["_pos"].to_numpy(),
                             name: out})

    labels = (items.join(F.broadcast(entry_df), "_bucket")
              .groupBy("_bucket").applyInPandas(
                  label, T.StructType([T.StructField("_bucket", T.IntegerType()),
                                       T.StructField("_pos", T.LongType()),
                                       T.StructField(name, T.LongType())])))
    return ranged.join(labels, ["_bucket", "_pos"]).drop("_bucket", "_pos", "_part")
