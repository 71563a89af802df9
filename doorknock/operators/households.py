"""One household per voter, from shared household numbers and shared addresses.

A voter file's household numbers have gaps, and voters at one address may carry
different ones.  Here two voters live together if they share a household number
or an address, directly or through others, so every list and count that uses
the result agrees.

Household numbers and addresses are the nodes of a graph.  A record that has both
links them, and so does a voter whose records differ.  All who live together share
these links, so there are far fewer of them than voters.  A number or address that
very many records share is one node with many links, never a list of its voters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorknock.functions.contact import clean_street
from doorknock.functions.text import collapse_spaces, col_or_null, id_rule
from doorknock.session import cut_lineage, delete_written


def _node(kind: str, *parts: Column) -> Column:
    """Name of a graph node: a digest, so that the order of nodes has nothing to do with the data's."""
    return F.unhex(F.md5(F.to_json(F.array(F.lit(kind), *parts))))


def household_records(v: DataFrame) -> DataFrame:
    """(voter_id, a, b): the node of each record's household number or else of its address; ``b`` is the address if it has both.

    A record without either has its voter's own node."""
    def c(name: str) -> Column:
        return col_or_null(name, v.columns)

    house, street = collapse_spaces(id_rule(c("house_number"))), clean_street(c("street_name"))
    place = [F.lower(x) for x in (house, street, *(collapse_spaces(c(n)) for n in ("apartment_number", "mailing_city", "county")))]
    at = F.col("place")
    nodes = v.where(F.col("voter_id") != "").select("voter_id", id_rule(c("hh_id")).alias("number"), F.array(*place).alias("place")).select(
        "voter_id", F.when(F.col("number") != "", _node("number", F.col("number"))).alias("number"),
        F.when((at[0] != "") & (at[1] != ""), _node("address", *(at[i] for i in range(5)))).alias("address"))
    return nodes.select("voter_id", F.coalesce("number", "address", _node("voter", F.col("voter_id"))).alias("a"),
                        F.when(F.col("number").isNotNull(), F.col("address")).alias("b"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is linked to another one.

    In each round every node joins its smallest neighbour and the merged nodes
    become the next round's graph.  As node names are digests, their number falls
    by a constant factor a round, also along long chains."""
    roots = None
    edges = cut_lineage(edges.where("a != b"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        left, right = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        merged = cut_lineage(edges.join(left, "a").join(right, "b").where("new_a != new_b")
                             .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        if roots is None:
            roots = step
        else:
            moved = cut_lineage(roots.join(step.toDF("root", "next"), "root", "left")
                                .select("node", F.coalesce("next", "root").alias("root")))
            delete_written(roots, step)
            roots = moved
        delete_written(edges)
        edges = merged
    return roots if roots is not None else edges.toDF("node", "root")


def unified_households(v: DataFrame) -> DataFrame:
    """Every voter with the smallest voter ID of the household and its number of voters."""
    records = cut_lineage(household_records(v))
    voters = cut_lineage(records.groupBy("voter_id").agg(F.min("a").alias("node"), F.max("a").alias("last")))
    differing = voters.where("node != last").select("voter_id", F.col("node").alias("b"))
    links = records.select("a", "b").where("b is not null").union(records.select("voter_id", "a").join(differing, "voter_id").select("a", "b"))
    rooted = voters.join(connected(links.distinct()), "node", "left").select("voter_id", F.coalesce("root", "node").alias("root"))
    sizes = rooted.groupBy("root").agg(F.min("voter_id").alias("household"), F.count("*").alias("members"))
    return rooted.join(sizes, "root").select("voter_id", "household", "members")
