"""Split documents into shards of equal size that keep linked documents together.

Balanced label propagation: every linked document starts in a random shard.
In each round a document wants to move to the shard where most documents of
its group are; moves between two shards are admitted only as far as they
balance out, plus a share of the room left.  Then each group settles whole in
the shard that holds most of it or, if that is full, in the one with the most
room, the largest groups first.  Single documents fill the shards up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging
from doorknock.operators.ordering import rank_within


def propagate_shards(members: DataFrame, staging: Staging, total: int, shards: int = 8, rounds: int = 6,
                     slack: float = 0.1) -> DataFrame:
    """(member, link, shard) for ``members`` (member, link): rows with equal ``link`` are drawn together.

    A shard may hold ``slack`` more than its share of ``total`` rows, linked or not, while members move."""
    most = (1 + slack) * total / shards
    placed = staging.keep(members.select("member", "link", F.pmod(F.xxhash64("member", F.lit(11)), F.lit(shards))
                                         .cast("int").alias("shard")))
    for turn in range(rounds):
        at = placed.groupBy("link", "shard").agg(F.count("*").alias("n"))
        best = (at.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("b"))
                .select("link", F.col("b.shard").alias("to")))
        wishes = placed.join(best, "link")
        flow = (wishes.groupBy("shard", "to").agg(F.count("*").alias("n"))).persist()
        back = flow.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("n").alias("returning"))
        load = flow.groupBy(F.col("shard").alias("to")).agg(F.sum("n").alias("load"))
        wanted = flow.where("shard != to").groupBy("to").agg(F.sum("n").alias("wanted"))
        room = (wanted.join(load, "to", "left")
                .select("to", (F.greatest(F.lit(0.0), most - F.coalesce("load", F.lit(0))) / F.col("wanted")).alias("room")))
        quota = (flow.where("shard != to").join(back, ["shard", "to"], "left").join(room, "to", "left")
                 .select("shard", "to", (F.coalesce("returning", F.lit(0)) / F.col("n") + F.col("room")).alias("admitted")))
        draw = F.pmod(F.xxhash64("member", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        moved = staging.keep(wishes.join(F.broadcast(quota), ["shard", "to"], "left")
                             .select("member", "link", F.when(draw < F.col("admitted"), F.col("to"))
                                     .otherwise(F.col("shard")).alias("shard")))
        flow.unpersist()
        staging.release(placed)
        placed = moved
    return placed


def settle_groups(classes: list[tuple[int, int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where whole groups go: (n, near, first, end, shard) for ``classes`` (n, near, groups) of groups of n rows.

    Groups are numbered from 0 in order of n and near, the shard they want;
    those from first to before end go to shard.  ``room``, the rows that each
    shard can take, is reduced.  Groups that fit nowhere are left out."""
    starts, at = {}, 0
    for n, near, groups in sorted(classes):
        starts[n, near], at = at, at + groups
    found = []
    for n, near, groups in sorted(classes, reverse=True):
        first, end, shard = starts[n, near], starts[n, near] + groups, near
        while first < end:
            taken = min(end - first, room[shard] // n)
            if taken:
                found.append((n, near, first, first + taken, shard))
                room[shard] -= taken * n
                first += taken
            shard = max(range(len(room)), key=room.__getitem__)
            if room[shard] < n:
                break
    return found


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text, ...) goes: doc_id, size, text_crc32, shard, slot.

    The shards' numbers of rows differ by one at most; ``slot`` counts from 0
    within a shard without gaps.  Rows with equal texts are linked and share a
    shard unless no shard has room for all of them once larger groups are
    placed; missing and empty texts are not linked.  ``size`` is the text's
    UTF-8 length plus one.  Repeated rows each get a slot of their own; other
    columns are ignored."""
    spark = docs.sparkSession
    staging = Staging(spark)
    text = F.coalesce("text", F.lit(""))
    rows = staging.keep(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(text != "", F.xxhash64("text")).alias("link")))
    total = rows.count()
    groups = staging.keep(rows.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1"))
    members = (rows.join(groups, "link").select(F.xxhash64("doc_id").alias("member"), "link").distinct())
    placed = propagate_shards(members, staging, total, shards, rounds)
    near = (placed.groupBy("link", "shard").agg(F.count("*").alias("held"))
            .groupBy("link").agg(F.max(F.struct("held", "shard"))["shard"].alias("near")))
    wishes = staging.keep(groups.join(near, "link"))
    room = [(s + 1) * total // shards - s * total // shards for s in range(shards)]
    settled = settle_groups([tuple(r) for r in wishes.groupBy("n", "near").count().collect()], room)
    held = [0] * shards
    for n, _, first, end, shard in settled:
        held[shard] += n * (end - first)
    homes = (rank_within(wishes, [], ["n", "near", "link"], "at")
             .join(F.broadcast(spark.createDataFrame(settled, "n long, near int, first long, end long, shard int")), ["n", "near"])
             .where("at > first and at <= end").select("link", "shard"))
    # Behind the settled groups stand those without a home, then single documents; they fill the room left in this order.
    homes = staging.keep(wishes.select("link").join(homes, "link", "left")
                         .select("link", F.coalesce("shard", F.lit(shards)).alias("home")))
    joined = (rows.join(homes, "link", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("home", F.lit(shards + 1)).alias("home"),
                      F.coalesce("link", F.xxhash64("doc_id")).alias("link")))
    ranked = rank_within(joined, [], ["home", "link", "doc_id"], "place")
    pick = lambda values, at: F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)
    behind = F.col("place") - 1 - sum(held)
    filled = [sum(room[:s]) for s in range(shards)]
    shard = F.when(F.col("home") < shards, F.col("home")).otherwise(
        sum(((behind >= f).cast("int") for f in filled[1:]), F.lit(0)))
    slot = F.when(F.col("home") < shards, F.col("place") - 1 - pick([sum(held[:s]) for s in range(shards)], F.col("shard"))).otherwise(
        pick(held, F.col("shard")) + behind - pick(filled, F.col("shard")))
    return (ranked.withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot")))
