"""Mine hard negatives: for an anchor and a similar row of its label, rows of other labels that score almost as high.

Scores are exact inner products of fixed-point vectors by the method of Four
Russians.  Eight dimensions of an anchor make a table of its 256 subset sums.
A candidate is stored as bit planes, one byte for the same eight dimensions, so
a byte looks up what eight dimensions add to one binary digit, and shifting and
adding the digits' sums gives the score.  Anchors go to all tasks in blocks of a
fixed size; tasks stream the candidates and keep each anchor's best ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging
from doorknock.llm.vectors import matrix

ANCHOR_BLOCK = 16384
TABLE_ANCHORS = 128
CANDIDATE_ROWS = 4096
# A task scores about this many pairs.
TASK_PAIRS = 1 << 28
# Components beyond this count as this, so that every score fits a long.
MOST = 1 << 26


def _packed(groups: int):
    """Candidates as rows of several thousand: ids, labels and bit planes (digit, group, candidate), the sign last."""
    def run(batches):
        for batch in batches:
            x = matrix(batch.column("vector"), 8 * groups)
            for a in range(0, len(x), CANDIDATE_ROWS):
                part = x[a:a + CANDIDATE_ROWS]
                digits = int(np.abs(part).max(initial=0)).bit_length() + 1
                planes = np.stack([np.packbits(((part >> d) & 1).astype(np.uint8), axis=1, bitorder="little").T for d in range(digits)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(c).slice(a, len(part)).to_numpy().tobytes()]) for c in ("vec_id", "label")]
                    + [pa.array([planes.tobytes()])], ["ids", "labels", "planes"])
    return run


def _subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(group, byte, anchor): the sum of the anchor's components whose bits are set."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    table = np.zeros((len(parts), 256, len(anchors)), dtype=kind)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + parts[:, bit, None]
    return table


def _scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidate, anchor) inner products, from the highest binary digit down; the sign digit counts negative."""
    digits, groups, n = planes.shape
    total = np.zeros((n, table.shape[2]), dtype=np.int64 if table.dtype == np.int64 else np.int32)
    found = np.empty((n, table.shape[2]), dtype=table.dtype)
    for digit in range(digits - 1, -1, -1):
        total += total
        one = np.take(table[0], planes[digit, 0], axis=0)
        for group in range(1, groups):
            np.take(table[group], planes[digit, group], axis=0, out=found, mode="clip")
            one += found
        if digit == digits - 1:
            total -= one
        else:
            total += one
    return total


class _Best:
    """The highest-scoring rows of each of many lists, ties by smaller id."""

    def __init__(self, lists: int, keep: int):
        self.keep, self.least = keep, np.full(lists, np.iinfo(np.int64).min)
        self.rows = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Add rows, all of whose lists lie between the smallest and the largest of ``at``."""
        if not len(at):
            return
        mine = (self.rows[0] >= at.min()) & (self.rows[0] <= at.max())
        rows = [np.concatenate([old[mine], new]) for old, new in zip(self.rows, (at, score, ids))]
        order = np.lexsort((rows[2], -rows[1], rows[0]))
        rows = [x[order] for x in rows]
        opens = np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))
        rank = np.arange(len(order)) - np.repeat(opens, np.diff(np.append(opens, len(order))))
        full = rank == self.keep - 1
        self.least[rows[0][full]] = rows[1][full]
        self.rows = tuple(np.concatenate([old[~mine], new[rank < self.keep]]) for old, new in zip(self.rows, rows))


def _search(anchors, keep: int, bounds=None):
    """Best candidates of each anchor: of its own label, or of the others within the bounds of each of its positives."""
    def run(batches):
        ids, labels, vectors = anchors.value
        most = np.abs(vectors).sum(axis=1).max(initial=0)
        low, high = bounds.value if bounds else (np.zeros((len(ids), 1), dtype=np.int64),) * 2
        lists = low.shape[1]
        best = _Best(len(ids) * lists, keep)
        if bounds:
            best.least = low.reshape(-1).copy()
        for batch in batches:
            for c_ids, c_labels, planes in zip(*(batch.column(c).to_pylist() for c in ("ids", "labels", "planes"))):
                c_ids, c_labels = np.frombuffer(c_ids, dtype=np.int64), np.frombuffer(c_labels, dtype=np.int64)
                planes = np.frombuffer(planes, dtype=np.uint8).reshape(-1, vectors.shape[1] // 8, len(c_ids))
                # The sum over one digit is at most ``most``, the score at most that shifted by all digits.
                kind = np.int16 if most < 1 << 15 else np.int32
                kind = np.int64 if most << len(planes) >= 1 << 31 else kind
                for a in range(0, len(ids), TABLE_ANCHORS):
                    mine = slice(a, a + TABLE_ANCHORS)
                    table = _subset_sums(vectors[mine], kind)
                    # Anchors are sorted by label, so a table has few.
                    for label in np.unique(labels[mine]) if not bounds else [None]:
                        rows = np.flatnonzero(c_labels == label) if not bounds else slice(None)
                        of = np.flatnonzero(labels[mine] == label) if not bounds else slice(None)
                        score = _scores(table[:, :, of], planes[:, :, rows])
                        least = best.least.reshape(-1, lists)[mine][of]
                        hit = score >= least.min(axis=1)
                        if bounds:
                            hit &= score <= high[mine].max(axis=1)
                        row, anchor = np.nonzero(hit)
                        score = score[row, anchor].astype(np.int64)
                        row, anchor = np.arange(len(c_ids))[rows][row], a + np.arange(len(ids[mine]))[of][anchor]
                        fits = (c_labels[row] != labels[anchor]) if bounds else (c_ids[row] != ids[anchor])
                        row, anchor, score = row[fits], anchor[fits], score[fits]
                        found = []
                        for k in range(lists):
                            at = anchor * lists + k
                            good = (score >= best.least[at]) & (score <= high[anchor, k]) if bounds else slice(None)
                            found.append((at[good], score[good], c_ids[row[good]]))
                        best.add(*map(np.concatenate, zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows], ["list", "score", "id"])
    return run


def _anchor_blocks(anchors: DataFrame, dimensions: int):
    """Ids, labels and vectors of a bounded number of anchors at a time."""
    held = []
    for r in anchors.toLocalIterator():
        held.append(r)
        if len(held) == ANCHOR_BLOCK:
            yield _block(held, dimensions)
            held = []
    if held:
        yield _block(held, dimensions)


def _block(rows: list, dimensions: int):
    rows.sort(key=lambda r: (r["label"], r["vec_id"]))
    return (np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows]),
            matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.int64())), dimensions))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        within: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Components become floor(scale * component).  A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller vec_id.
    The positives of an anchor are its first other rows of the same label.  For
    each positive, the negatives are the first rows of other labels whose score
    lies ``within`` these percentages of the positive's, bounds included.

    Rows without a vec_id, label or vector, or with a missing or non-finite
    component, take no part; shorter vectors are filled up with zeros.  Rows with
    the anchor's vec_id are not its positives; other repeated rows count one by one."""
    spark = vectors.sparkSession
    staging = Staging(spark)
    component = lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x.cast("double") * scale))).cast("long")
    whole = staging.keep(vectors.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).where(
        "vec_id is not null and label is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "anchor",
                F.transform("embedding", component).alias("vector")))
    size, n = whole.agg(F.max(F.size("vector")), F.count("*")).first()
    groups = max(1, -(-(size or 0) // 8))
    candidates = staging.keep(whole.select("vec_id", "label", "vector").mapInArrow(_packed(groups), "ids binary, labels binary, planes binary"))
    made = []
    for ids, labels, parts in _anchor_blocks(whole.where("anchor"), 8 * groups):
        tasks = max(spark.sparkContext.defaultParallelism, n * len(ids) // TASK_PAIRS)
        block = spark.sparkContext.broadcast((ids, labels, parts))
        best = lambda search, keep: (
            candidates.repartition(tasks).mapInArrow(search, "list long, score long, id long")
            .withColumn("rank", F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= keep))
        found = best(_search(block, positives), positives).toPandas()
        # A place without a positive has bounds that no score meets.
        low, high = np.full((len(ids), positives), np.iinfo(np.int64).max), np.full((len(ids), positives), np.iinfo(np.int64).min)
        place = found["list"].to_numpy(), found["rank"].to_numpy() - 1
        score = found["score"].to_numpy()
        low[place], high[place] = -(-score * within[0] // 100), score * within[1] // 100
        pairs = spark.createDataFrame(
            pa.table({"list": place[0] * positives + place[1], "anchor_id": ids[place[0]], "positive_id": found["id"].to_numpy(),
                      "positive_score": score}))
        mined = best(_search(block, negatives, spark.sparkContext.broadcast((low, high))), negatives)
        made.append(staging.keep(mined.join(pairs, "list").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    staging.release(whole, candidates)
    if not made:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(made[0].schema).parquet(*(staging.made[id(df)] for df in made))
