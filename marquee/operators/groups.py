"""Sets of nodes that share several groups, of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.graph import sharing_pairs
from marquee.session import materialize, materialize_by


def closed_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Every set of two or more nodes that shares at least ``min_shared`` groups and that no node can join without losing one.

    Such a set is named by the groups that it shares, so the search goes from groups to groups: it starts
    with those of every pair, and each step counts, for every other node, which of a set's groups that node is in too.
    What is left with it is the next set, taken up once however many ways lead there.  The work
    grows with the groups of the sets that are found; nodes of a large group that share little else are never compared.

    Input: distinct (node, via) rows without nulls.  Output: people (sorted array), shared.
    """
    parts = {"n": F.count(F.lit(1)), "x": F.bit_xor(F.xxhash64("via")), "y": F.bit_xor(F.xxhash64(F.lit("second"), "via"))}
    name = F.struct(*[part.alias(c) for c, part in parts.items()])
    name_of_pair = F.struct(*[part.over(Window.partitionBy("a", "b")).alias(c) for c, part in parts.items()])
    shared = materialize(sharing_pairs(memberships, min_shared, every_group=True).select("a", "b", "via", name_of_pair.alias("set")), "sets")
    # Only nodes of such pairs can be in a set.  They are kept by group, so that steps move sets only.
    members = materialize_by(shared.groupBy("via").agg(F.array_union(F.collect_set("a"), F.collect_set("b")).alias("nodes")), "via", "sets")
    groups = materialize(shared.select("set", "via").distinct(), "sets")

    found = []
    while True:
        # A set's groups are brought together before their nodes are counted, which are many more.
        met = groups.join(members, "via").repartition("set").select("set", "via", F.explode("nodes").alias("node"))
        counts = materialize(met.groupBy("set", "node").agg(name.alias("left")).where(F.col("left.n") >= min_shared), "sets")
        found.append(materialize(counts.where("left = set").groupBy("set").agg(F.array_sort(F.collect_list("node")).alias("people")), "sets"))
        seen = reduce(DataFrame.unionByName, found)
        after = counts.where("left != set").groupBy("left").agg(
            F.min(F.struct("set", "node")).alias("origin"))
        after = materialize(after.join(seen.select(F.col("set").alias("left")), "left", "left_anti"), "sets")
        if after.isEmpty():
            return seen.select("people", F.col("set.n").alias("shared"))
        groups = materialize(after.select("left", "origin.*").join(groups, "set").join(members, "via").where(
            "array_contains(nodes, node)").select(F.col("left").alias("set"), "via"), "sets")
