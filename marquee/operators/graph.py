"""Graph algorithms over DataFrames: connected components, breadth-first search, frequent pairs, PageRank.

Iterative jobs cut their lineage every round with a reliable checkpoint or a
written table in the cluster's shared checkpoint folder, so a
lost executor only recomputes the current round and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marquee.session import materialize, materialize_by

LARGE = 100  # nodes that a group may have before some of its pairs are looked up instead of formed
BUSY_SHARE = 100_000  # a node with more than one in so many of all memberships is busy


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self-loops dropped, each once."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge links a node to a centre that is never a leaf (the converged form)."""
    leaves = e.groupBy("a").agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    if not leaves.where("lo != hi").isEmpty():
        return False
    centres = e.select(F.col("b").alias("a")).distinct()
    return leaves.join(centres, "a", "left_semi").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    Alternates the Large-Star and Small-Star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
    set is a forest of stars (then both steps change nothing); it converges in
    O(log^2 n) rounds and, at the end, every edge links a node to its
    component's minimum.  Each node's smallest neighbour is written as a table
    before the edges are joined to it: the join then reads two plain tables, so
    Spark can split a node that holds a large share of the edges over many tasks.
    Raises RuntimeError if ``max_rounds`` do not suffice.  Input: columns a, b.
    Output: node, component.
    """
    e = materialize(_normalize(edges), "edges")
    rounds = 0
    while not _is_star_forest(e):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        # Large-Star: every node links its larger neighbours to the smallest node it sees.
        adj = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialize(adj.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "edges")
        large = materialize(_normalize(e.select(F.col("b").alias("a"), F.col("a").alias("b")).join(low, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))), "edges")
        # Small-Star: every node links itself and its smaller neighbours to the smallest of them.
        low = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "edges")
        e = materialize(_normalize(large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            low.select("a", F.col("m").alias("b")))), "edges")
    roots = e.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def bfs_hops(bipartite: DataFrame, source: str, node: str = "nconst", via: str = "tconst") -> DataFrame:
    """Shortest-path hop counts from ``source`` in the graph linking nodes that share a ``via`` value.

    Works on the bipartite (node, via) rows directly: each round moves from the
    frontier's via values to their nodes, and never revisits a via value or a
    node, so the total work is linear in the input and no node pairs are built.
    The rows are kept in buckets of either column, so that rounds shuffle only what they reach.
    Output: node, hops (source has 0).  A source absent from the input gives no rows.
    """
    links = materialize_by(bipartite.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct(), "n", "hops")
    by_via = materialize_by(links, "v", "hops")
    start = links.where(F.col("n") == source).select("n").distinct().withColumn("hops", F.lit(0))
    start = materialize_by(start, "n", "hops")
    if start.isEmpty():
        return start.select(F.col("n").alias(node), "hops")
    # Visited nodes and via values are kept as one table per hop;
    # their union is a union of scans.  A hop's neighbours are at most one hop nearer or
    # farther, so new nodes are told from the last two levels and new via values from the last one.
    levels, via_levels, frontier, hop = [start], [], start.select("n"), 0
    while True:
        hop += 1
        vias = links.join(frontier, "n", "left_semi").select("v").distinct()
        for seen in via_levels[-1:]:
            vias = vias.join(seen, "v", "left_anti")
        vias = materialize_by(vias, "v", "hops")
        reached = by_via.join(vias, "v", "left_semi").select("n").distinct()
        for seen in levels[-2:]:
            reached = reached.join(seen.select("n"), "n", "left_anti")
        reached = materialize_by(reached.withColumn("hops", F.lit(hop)), "n", "hops")
        if reached.isEmpty():
            break
        levels.append(reached)
        via_levels.append(vias)
        frontier = reached.select("n")
    visited = levels[0]
    for level in levels[1:]:
        visited = visited.unionByName(level)
    return visited.select(F.col("n").alias(node), F.col("hops").cast("int").alias("hops"))


def sharing_pairs(memberships: DataFrame, min_shared: int, every_group: bool = False) -> DataFrame:
    """Pairs of nodes that are together in at least ``min_shared`` groups, without forming every pair of a large group.

    Groups of up to ``LARGE`` nodes form all their pairs.  Of the larger ones, each node's ``min_shared - 1``
    largest are set aside.  With all groups in one order of size, the smallest group that such a pair shares is
    followed by ``min_shared - 1`` more shared ones, so neither node has set it aside: pairs are
    formed only in groups that both have kept.  The groups set aside are then looked
    up for those pairs alone.  A huge group forms pairs only of nodes that are
    in still larger ones.

    Input: distinct (node, via) rows without nulls.  Output: a, b (a < b), shared; with ``every_group`` a row
    for each group that a pair shares, named by ``via``.
    """
    large = materialize(memberships.groupBy("via").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LARGE), "groups")
    some_large, kept = not large.isEmpty(), memberships
    if some_large:
        largest = Window.partitionBy("node").orderBy(F.desc("size"), F.desc("via"))
        aside = materialize(memberships.join(large, "via").withColumn("place", F.row_number().over(largest)).where(
            F.col("place") < min_shared).groupBy("node").agg(F.collect_list("via").alias("aside")), "groups")
        kept = memberships.join(aside.select("node", F.explode("aside").alias("via")), ["node", "via"], "left_anti")
    pairs = kept.withColumnRenamed("node", "a").join(kept.withColumnRenamed("node", "b"), "via").where("a < b").select("a", "b", "via")
    if not every_group:
        pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    if some_large:
        pairs = materialize(pairs, "pairs")
        met = pairs.select("a", "b").distinct() if every_group else pairs
        lookups = met.join(aside.select(F.col("node").alias("a"), F.col("aside").alias("of_a")), "a", "left").join(
            aside.select(F.col("node").alias("b"), F.col("aside").alias("of_b")), "b", "left").select("a", "b", F.explode(F.expr(
                "concat(transform(coalesce(of_a, array()), v -> struct(b AS node, v AS via)), "
                "transform(array_except(coalesce(of_b, array()), coalesce(of_a, array())), v -> struct(a AS node, v AS via)))")).alias("at"))
        more = lookups.select("a", "b", "at.*").join(memberships, ["node", "via"], "left_semi").withColumn("shared", F.lit(1).cast("bigint"))
        pairs = pairs.unionByName(more.select(pairs.columns))
        if not every_group:
            pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    if every_group:
        pairs = pairs.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("a", "b")))
    return pairs.where(F.col("shared") >= min_shared)


class GroupSums:
    """Adds up a value of every node per group and hands the sums back to the groups' members, over and over.

    The memberships are kept in buckets by group and, for most nodes, by node too, so a step shuffles values only.
    Busy nodes, of which there are fewer than ``BUSY_SHARE``, often have most memberships; their values are
    sent to all tasks instead of once per membership, which also keeps one task from holding all groups of a node.

    Input: distinct (node, via) rows without nulls; more columns are dropped.
    """

    def __init__(self, memberships: DataFrame):
        self.links = materialize_by(memberships.select("node", "via"), "via", "groups")
        least = self.links.count() // BUSY_SHARE
        self.busy = materialize(self.links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max(least, 1)).select(
            "node"), "groups")
        self.calm_links = materialize_by(self.links.join(F.broadcast(self.busy), "node", "left_anti"), "node", "groups")
        self.busy_links = materialize_by(self.links.join(F.broadcast(self.busy), "node", "left_semi"), "via", "groups")

    def of_members(self, values: DataFrame, value: str) -> DataFrame:
        """(node, part): for every membership the sum of ``value`` over the group's members; ``values`` has one row per node."""
        values = values.select("node", F.col(value).alias("part"))
        busy = F.broadcast(values.join(F.broadcast(self.busy), "node", "left_semi"))
        calm_sums = self.calm_links.join(values, "node").groupBy("via").agg(F.sum("part").alias("calm"))
        busy_sums = self.busy_links.join(busy, "node").groupBy("via").agg(F.sum("part").alias("busy"))
        return self.links.join(calm_sums, "via", "left").join(busy_sums, "via", "left").select(
            "node", (F.coalesce("calm", F.lit(0.0)) + F.coalesce("busy", F.lit(0.0))).alias("part"))


def pagerank(memberships: DataFrame, damping: float = 0.85, tol: float = 1e-4, max_iter: int = 300) -> DataFrame:
    """PageRank of the graph that links two nodes when they share a group, without building its links.

    Solves PR(v) = (1-d)/N + d * sum over neighbours u of y(u), where
    y(u) = PR(u)/deg(u).  The neighbours' sum is taken group by group: each group
    adds up its members' values once, every member takes that total less its own part, and
    what nodes sharing k groups then count k times is taken back k - 1 times.  So a
    step's work grows with the memberships, not with the square of a group's size.

    Times deg(v), this is a symmetric system in y, solved by conjugate gradients
    (Hestenes and Stiefel, 1952) in far fewer steps than power iteration takes.  What y
    leaves unsolved is known at each step; divided by 1-d, the largest such rest bounds the
    error of every y.  The solver stops when that keeps every score's relative error within
    ``tol``, and raises RuntimeError if ``max_iter`` steps do not suffice.

    Input: distinct (node, via) rows without nulls.  Output: node, degree, pagerank; nodes without a
    neighbour are left out.
    """
    sizes = materialize(memberships.groupBy("via").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "groups")
    links = materialize(memberships.join(sizes, "via"), "groups")
    twice = sharing_pairs(links.select("node", "via"), 2).withColumn("excess", F.col("shared") - 1)
    twice = materialize_by(twice.select("a", "b", "excess").unionByName(
        twice.select(F.col("b").alias("a"), F.col("a").alias("b"), "excess")), "b", "pairs")
    nodes = materialize_by(links.select("node", (F.col("size") - 1).alias("others"), F.lit(1).alias("groups")).unionByName(
        twice.select(F.col("a").alias("node"), (-F.col("excess")).alias("others"), F.lit(0).alias("groups"))).groupBy("node").agg(
        F.sum("others").alias("degree"), F.sum("groups").alias("groups")), "node", "ranks")
    n, ends = nodes.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if n == 0:
        return nodes.select("node", "degree", F.lit(None).cast("double").alias("pagerank"))
    sums = GroupSums(links)
    # Without damping all y would be equal: a start near the solution.
    state = nodes.withColumn("y", F.lit(1 / ends)).withColumn("rest", (1 - damping) * (1 / n - F.col("degree") / ends)).withColumn(
        "way", F.col("rest") / F.col("degree"))
    for _ in range(max_iter):
        parts = sums.of_members(state, "way").unionByName(
            twice.join(state.select(F.col("node").alias("b"), "way"), "b").select(
                F.col("a").alias("node"), (-F.col("excess") * F.col("way")).alias("part")))
        step = parts.groupBy("node").agg(F.sum("part").alias("part")).join(state, "node").withColumn(
            "image", F.col("degree") * F.col("way") - damping * (F.col("part") - F.col("groups") * F.col("way"))).drop("part")
        seen = Observation()
        state = materialize_by(step.observe(
            seen, F.max(F.abs("rest") / F.col("degree")).alias("error"), F.min("y").alias("least"),
            F.sum(F.col("way") * F.col("image")).alias("bend"), F.sum(F.col("rest") ** 2 / F.col("degree")).alias("now"),
            F.sum(F.col("rest") * F.col("image") / F.col("degree")).alias("mixed"),
            F.sum(F.col("image") ** 2 / F.col("degree")).alias("square")), "node", "ranks")
        m = seen.get
        if m["error"] <= (1 - damping) * tol * m["least"]:
            return state.select("node", "degree", (F.col("y") * F.col("degree")).alias("pagerank"))
        length = m["now"] / m["bend"]
        turn = 1 - (2 * length * m["mixed"] - length**2 * m["square"]) / m["now"]
        state = state.select("node", "degree", "groups", (F.col("y") + length * F.col("way")).alias("y"),
                             (F.col("rest") - length * F.col("image")).alias("rest"), "way").withColumn(
            "way", F.col("rest") / F.col("degree") + turn * F.col("way"))
    raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
