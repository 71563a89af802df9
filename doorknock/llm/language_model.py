"""Score texts under models learned from the corpus: a context tree over bytes and word frequencies.

Counts of words and of byte contexts grow with the corpus and are never brought
together.  Documents are dealt to blocks; a block sends its distinct words and
contexts, packed by range, to the owners of the ranges, which add up the blocks'
counts and send each block what they know of its own words and contexts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.byte_contexts import byte_windows
from doorknock.llm.context_tree import LONG, SHORT, Trunk, branch
from doorknock.llm.staging import Staging
from doorknock.llm.text_blocks import LOWER, mix, sorted_groups, span_hashes, text_blocks, words

BLOCK_TEXT = 16 << 20
END_WORD = np.uint64(1)  # stands behind every text
_TRUNK = (1 << 8 * (SHORT + 1)) - 1


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(packed: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=kind)


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _word_lists(column: pa.Array):
    """Per slice of texts: first row, word hashes (an end behind each text) and the texts' starts among them."""
    for row, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        yield row, data, offsets, np.insert(span_hashes(data, starts, ends), first[1:], END_WORD), first[:-1] + np.arange(len(first) - 1)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return values, np.bincount(at, np.concatenate([p[1] for p in parts]), len(values)).astype(np.int64)


def _counted(keys: np.ndarray, starts: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts; ``starts``: each text's first key."""
    at, values = pd.factorize(keys)
    return values, np.bincount(at, np.repeat(train, np.diff(np.append(starts, len(keys)))), len(values))


def _owned(keys: np.ndarray, counts: np.ndarray, spread: np.ndarray, ranges: int):
    """(range, packed keys, packed counts) of sorted keys by the range that ``spread`` falls into."""
    owner = ((spread >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(ranges + 1))
    for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            yield r, _pack_sorted(keys[order[a:b]]), _pack(counts[order[a:b]])


def _block_lists(ranges: int):
    """Each block's distinct words and byte contexts with their counts in its training texts, a row per range and kind."""
    def flush(block, found, grams):
        found, counts = _merge(found)
        rows = [(False, *row) for row in _owned(found, counts, found, ranges)]
        grams, counts = _merge(grams)
        # Contexts with the same last bytes form a branch of the tree and stay together.
        last = mix(grams >> np.uint64(8) & np.uint64((1 << 8 * (SHORT + 1)) - 1))
        rows += [(True, *row) for row in _owned(grams, counts, last, ranges)]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(rows), pa.int64()),
             *(pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.bool_(), pa.int64(), pa.binary(), pa.binary())))],
            ["block", "bytewise", "range", "keys", "counts"])

    def run(batches):
        block, found, grams = None, [], []
        for batch in batches:
            for part in sorted_groups(iter([batch]), "block"):
                now = part.column("block")[0].as_py()
                if found and now != block:
                    yield flush(block, found, grams)
                    found, grams = [], []
                block = now
                part = part.combine_chunks()
                train = part.column("train").to_numpy(zero_copy_only=False)
                for row, _, _, hashes, starts in _word_lists(part.column("text").chunk(0)):
                    found.append(_counted(hashes, starts, train[row:row + len(starts)]))
                for row, data, offsets in text_blocks(part.column("text").chunk(0)):
                    codes, starts = byte_windows(data, offsets, LONG)
                    grams.append(_counted(codes.view(np.uint64), starts, train[row:row + len(starts)]))
                if len(found) > 16:
                    found, grams = [_merge(found)], [_merge(grams)]
        if found:
            yield flush(block, found, grams)
    return run


_TRUNK_ROWS = pa.list_(pa.struct([("code", pa.int64()), ("n", pa.int64()), ("longer", pa.float64())]))


def _trunk_rows(codes: np.ndarray, counts: np.ndarray, contexts: np.ndarray, weight: np.ndarray) -> list[dict]:
    """What a range adds to the trunk: counts of its short codes, and the log weights of its branches at one code of each context."""
    short, at = np.unique(codes & _TRUNK, return_inverse=True)
    n = np.bincount(at, counts, len(short)).astype(np.int64)
    longer = np.bincount(np.searchsorted(short >> 8, contexts & (_TRUNK >> 8)), weight, len(short))
    return [{"code": c, "n": k, "longer": w} for c, k, w in zip(short.tolist(), n.tolist(), longer.tolist())]


def _range_totals(batches):
    """What the corpus says of each block's words (their counts) and byte codes (see ``context_tree.branch``).

    ``total``, ``distinct`` and ``trunk`` of the range stand in one of its rows."""
    for part in sorted_groups(batches, "owner"):
        bytewise = part.column("bytewise")[0].as_py()
        found = [_unpack_sorted(b) for b in part.column("keys").to_pylist()]
        values, totals = _merge(list(zip(found, (_unpack(b, np.int64) for b in part.column("counts").to_pylist()))))
        trunk, answers = [], totals
        if bytewise:
            codes = values.view(np.int64)
            said, contexts, weight = branch(codes, totals.astype(float))
            trunk, answers = _trunk_rows(codes, totals, contexts, weight), said.astype(np.float32)
        rest = [0] * (len(found) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.column("block").to_pylist(), pa.int64()), pa.array([bytewise] * len(found)), pa.array(part.column("keys").to_pylist(), pa.binary()),
             pa.array([_pack(answers[np.searchsorted(values, f)]) for f in found], pa.binary()),
             pa.array([0 if bytewise else int(totals.sum()), *rest], pa.int64()),
             pa.array([0 if bytewise else int((totals > 0).sum()), *rest], pa.int64()),
             pa.array([trunk, *([] for _ in rest)], _TRUNK_ROWS)],
            ["block", "bytewise", "keys", "answers", "total", "distinct", "trunk"])


def _lookup(lists: pa.Table, bytewise: bool) -> tuple[np.ndarray, np.ndarray]:
    """A block's words or byte codes, sorted, with the answers of their owners."""
    rows = [(_unpack_sorted(k), _unpack(a, np.float32 if bytewise else np.int64)) for k, a, b in
            zip(*(lists.column(c).to_pylist() for c in ("keys", "answers", "bytewise"))) if b == bytewise]
    keys, answers = (np.concatenate(x) for x in zip(*rows))
    order = np.argsort(keys)
    return keys[order], answers[order]


def _score(trunk, total: int, distinct: int):
    def run(batches):
        block, known, lists = None, None, []
        for batch in batches:
            for part in sorted_groups(iter([batch]), "block"):
                part = part.combine_chunks()
                now = part.column("block")[0].as_py()
                if now != block:
                    block, known, lists = now, None, []
                lists.append(part.filter(pc.is_valid(part.column("keys"))))
                texts = part.filter(pc.is_null(part.column("keys"))).combine_chunks()
                if not texts.num_rows:
                    continue
                if known is None:
                    lists = pa.concat_tables(lists)
                    known, counts = _lookup(lists, False)
                    logs = np.log10((counts + 1) / (total + distinct + 1))
                    codes, said = _lookup(lists, True)
                    code_logs = trunk.value.log10(codes.view(np.int64), said)
                    lists = []
                ids = texts.column("doc_id").chunk(0)
                for row, _, _, hashes, starts in _word_lists(texts.column("text").chunk(0)):
                    at = np.searchsorted(known, hashes)
                    n = np.diff(np.append(starts, len(hashes)))
                    scores = []
                    for _, data, offsets in text_blocks(texts.column("text").chunk(0).slice(row, len(starts))):
                        windows, first = byte_windows(data, offsets, LONG)
                        place, distinct_windows = pd.factorize(windows.view(np.uint64))
                        scores.append(np.add.reduceat(code_logs[np.searchsorted(codes, distinct_windows)][place], first))
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(row, len(starts)), pa.array(n, pa.int64()),
                         pa.array(np.add.reduceat((counts[at] > 0).astype(np.int64), starts)),
                         pa.array(np.full(len(starts), total), pa.int64()),
                         pa.array(np.add.reduceat(logs[at], starts)), pa.array(np.concatenate(scores))],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, train: boolean, ...) under models of the rows with ``train``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under word frequencies with add-one
    smoothing) and score (log10 probability under the context tree).  Tokens
    are words between ASCII white space, A-Z lower-cased, and one end for each
    text.  A missing text counts as empty: its only token is the end.  Without
    training rows every byte and word is equally unknown.  Repeated rows are
    scored, and learned from, once each."""
    spark = docs.sparkSession
    staging = Staging(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    totals = staging.keep(
        dealt.select("block", "text", "train").repartition("block").sortWithinPartitions("block")
        .mapInArrow(_block_lists(blocks), "block long, bytewise boolean, range long, keys binary, counts binary")
        .withColumn("owner", F.col("range") * 2 + F.col("bytewise").cast("int"))
        .repartition("owner").sortWithinPartitions("owner")
        .mapInArrow(_range_totals, "block long, bytewise boolean, keys binary, answers binary, total long, distinct long, "
                                   "trunk array<struct<code: long, n: long, longer: double>>"))
    total, distinct = totals.agg(F.sum("total"), F.sum("distinct")).first()
    short = (totals.select(F.inline("trunk")).groupBy("code").agg(F.sum("n").alias("n"), F.sum("longer").alias("longer"))
             .orderBy("code").toArrow())
    trunk = spark.sparkContext.broadcast(Trunk(*(short.column(c).to_numpy() for c in ("code", "n", "longer"))) if short.num_rows else None)
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in (("bytewise", "boolean"), ("keys", "binary"), ("answers", "binary"))]
    both = (totals.select("block", "bytewise", "keys", "answers", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
            .union(dealt.select("block", *missing, "doc_id", "text")))
    return (both.repartition("block").sortWithinPartitions("block", F.col("keys").isNull())
            .mapInArrow(_score(trunk, total or 0, distinct or 0),
                        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
