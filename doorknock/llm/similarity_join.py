"""Near-duplicate documents: a Jaccard self-join on word shingles.

Documents with equal shingle sets are one *node*.  Nodes that agree on a band
of three min-hashes meet in a bucket; with 32 bands, two nodes at similarity
0.8 miss each other in every bucket with a probability below 1e-9.  Buckets
only propose: links are decided exactly on the full shingle sets, by a
signature tree over each unit of at most a few hundred nodes.

Large buckets are never brought together.  A bucket is cut into chunks, each
joined to the bucket's first node, which connects most groups of copies in
one pass.  A second pass takes only those buckets whose nodes are still in
different components and joins the nodes outside the bucket's main component
with each other and with that component, chunk by chunk, so no pair is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.components import connected_components
from doorknock.llm.signature_tree import signature_links
from doorknock.llm.staging import Staging
from doorknock.llm.text_blocks import mix, shingle_sets, sorted_groups, text_blocks

BANDS, ROWS = 32, 3
FIRST_BANDS = 4
CHUNK = 128

_random = np.random.default_rng(7)
_TIMES = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of non-empty sets, one row per set."""
    tokens = np.concatenate(sets)
    at = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.stack([np.minimum.reduceat(mix_low(tokens, t), at) for t in _TIMES], axis=1)
    keys = np.full((len(sets), BANDS), np.uint64(1))
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, r::ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def mix_low(tokens: np.ndarray, times: np.uint64) -> np.ndarray:
    """One random order of the tokens; they are hashes, so a product is enough."""
    return tokens * times


def _profiles(shingle_words: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                node = np.zeros(len(sets), dtype=np.uint64)
                keys = np.zeros((0, BANDS), dtype=np.uint64)
                if len(full):
                    chosen = [sets[i] for i in full]
                    at = np.cumsum([0, *sizes[full][:-1]])
                    node[full] = mix(np.add.reduceat(mix(np.concatenate(chosen)), at))
                    keys = _bands(chosen)
                counts = np.where(sizes > 0, BANDS, 0)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, len(sets)), pa.array(sizes, pa.int64()),
                    pa.array(node.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                             pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "n_shingles", "node", "bands"])
    return run


def _sets(shingle_words: int):
    def run(batches):
        for batch in batches:
            nodes = batch.column("node")
            for row, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [nodes.slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "shingles"])
    return run


def _links(percent: int):
    def run(batches):
        for unit in sorted_groups(batches, "unit"):
            nodes = unit.column("node").to_pylist()
            sets = {n: np.frombuffer(s, dtype=np.uint64) for n, s in zip(nodes, unit.column("shingles").to_pylist())}
            ids = list(sets)
            found = signature_links(list(sets.values()), percent)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i, _ in found], pa.int64()),
                     pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])
    return run


def _distinct_units(units: DataFrame) -> DataFrame:
    """Units (unit, node) without those whose nodes another unit has as well.

    A small group of copies shares most of its buckets; one of them is enough."""
    content = (units.groupBy("unit").agg(F.count("*").alias("n"), F.bit_xor("node").alias("x"),
                                         F.bit_xor(F.xxhash64("node")).alias("y"))
               .where("n > 1").groupBy("n", "x", "y").agg(F.min("unit").alias("unit")).select("unit"))
    return units.join(content, "unit", "left_semi")


def _join_units(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return (units.join(sets, "node").select("unit", "node", "shingles")
            .repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_links(percent), "a long, b long"))


def _first_units(members: DataFrame) -> DataFrame:
    """Each bucket in chunks, its first node in every one of them."""
    chunks = F.ceil(F.col("nodes") / CHUNK)
    own = members.select("bucket", F.pmod(F.xxhash64("node"), chunks).alias("chunk"), "node")
    lead = (members.groupBy("bucket").agg(F.min("node").alias("node"), F.max("nodes").alias("nodes"))
            .where(F.col("nodes") > CHUNK)
            .select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"), "node"))
    return own.union(lead).distinct().select(F.xxhash64("bucket", "chunk").alias("unit"), "node")


def _chunked(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Units that bring every node of ``left`` together with every node of ``right`` under the same key."""
    count = lambda side, n: side.groupBy(key).agg(F.ceil(F.count("*") / CHUNK).alias(n))
    chunks = count(left, "lefts").join(count(right, "rights"), key)
    to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    a = left.join(chunks, key).select(key, F.pmod(F.xxhash64("node"), "lefts").alias("i"), to("rights").alias("j"), "node")
    b = right.join(chunks, key).select(key, to("lefts").alias("i"), F.pmod(F.xxhash64("node"), "rights").alias("j"), "node")
    return a.union(b).distinct().select(F.xxhash64(key, "i", "j").alias("unit"), "node")


def _open_units(members: DataFrame, roots: DataFrame, staging: Staging) -> DataFrame:
    """Units for the pairs that share a bucket but no component yet.

    Nodes outside a bucket's main component meet each other by bucket, but meet
    the main component's nodes only once, however many buckets they share."""
    known = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    sizes = known.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("m"), F.sum("n").alias("all"))
            .where(F.col("m.n") < F.col("all")).select("bucket", F.col("m.root").alias("main")))
    known = staging.keep(known.join(main, "bucket"))
    rest = known.where("root != main")
    outside = rest.select("main", "node").distinct()
    inside = known.where("root = main").select("main", "node").distinct()
    return _chunked(rest.select("bucket", "node"), rest.select("bucket", "node"), "bucket").union(
        _chunked(outside, inside, "main"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Words are split at ASCII white space with A-Z lower-cased.  Two documents
    link when ``100 * intersection >= percent * union`` of their sets of
    distinct ``shingle_words``-word shingles; ``component_id`` is the smallest
    doc_id reachable by links.  A text with fewer words has its whole word
    sequence as its only shingle.  A missing or blank text has no shingles and
    links with nothing: its component is its own doc_id.  Repeated rows come
    back once each; a missing doc_id gets a component from its copies, if any.
    Other columns are ignored."""
    staging = Staging(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    profiles = staging.keep(texts.mapInArrow(
        _profiles(shingle_words), "doc_id long, n_shingles long, node long, bands array<long>"))
    banded = (profiles.where("n_shingles > 0").groupBy("node").agg(F.min_by("bands", "doc_id").alias("bands"))
              .select("node", F.posexplode("bands").alias("band", "bucket")))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("nodes")).where("nodes > 1")
    members = staging.keep(banded.join(shared, "bucket"))
    candidates = members.select("node").distinct()
    keepers = (profiles.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
               .join(candidates, "node"))
    sets = staging.keep(texts.join(keepers, "doc_id").select("node", "text")
                        .mapInArrow(_sets(shingle_words), "node long, shingles binary"))
    first = staging.keep(_join_units(_distinct_units(_first_units(members.where(F.col("band") < FIRST_BANDS))),
                                     sets, percent))
    roots = connected_components(first, staging)
    second = staging.keep(_join_units(_distinct_units(_open_units(members, roots, staging)), sets, percent))
    roots = connected_components(first.union(second), staging)
    staging.release(members, sets)
    nodes = (profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    answers = nodes.join(smallest, "root").select("node", "component_id")
    return profiles.join(answers, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
