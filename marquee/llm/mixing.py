"""Mixing sources to target weights by hierarchical budgets.

Documents are the leaves of a tree such as domain, language, source.  A token
budget is split at every node by the weights of its children.  A child that holds
too little, even repeated, leaves its shortage to its siblings; only what a whole
branch cannot hold reaches the branches beside it.  Each leaf then reads its
documents in a seeded order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

BUCKET_DOCUMENTS = 1000
TOKENS = r"[^\x20\x09-\x0D]+"


def token_count(text: str = "text") -> Column:
    """Words between white space."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKENS)), F.lit(0)).cast("bigint")


def _share_out(nodes: DataFrame, parent: list[str], weights: Mapping[tuple, float], path: list[str]) -> DataFrame:
    """Split each parent's ``given`` among its children: by weight, but no child gets more than its ``room``.

    Children are filled in the order of room per weight; those that fit entirely are full.
    """
    weight = F.lit(1.0)
    for key, value in weights.items():
        if len(key) == len(path):
            same = F.lit(True)
            for name, part in zip(path, key):
                same = same & F.col(name).eqNullSafe(F.lit(part))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    order = Window.partitionBy(*parent).orderBy("_need", *path)
    rows = nodes.withColumn("_w", weight).withColumn(
        "_need", F.when(F.col("_w") > 0, F.col("room") / F.col("_w")).otherwise(F.lit(float("inf"))))
    rows = rows.withColumn("_before", F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("_rest", F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    full = (F.col("_w") > 0) & (F.col("_need") * F.col("_rest") + F.col("_before") <= F.col("given") * (1 + 1e-12))
    rows = rows.withColumn("_full", full)
    every = Window.partitionBy(*parent)
    spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("room"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_w"))).over(every)
    part = F.when(F.col("_w") > 0, F.col("_w") * (F.col("given") - spent) / open_weight).otherwise(0.0)
    return rows.withColumn("given", F.when(F.col("_full"), F.col("room")).otherwise(F.greatest(part, F.lit(0.0)))).drop(
        "_w", "_need", "_before", "_rest", "_full")


def budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], total: float, max_epochs: int) -> DataFrame:
    """Token budget ``given`` of each leaf; ``leaves`` has the level columns and ``tokens``."""
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    given = leaves.agg(F.least(F.sum("room"), F.lit(float(total))).alias("given"))
    above: list[str] = []
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"))
        if above:
            join = [F.col(f"n.{c}").eqNullSafe(F.col(f"g.{c}")) for c in above]
            nodes = nodes.alias("n").join(given.alias("g"), join).select("n.*", "g.given")
        else:
            nodes = nodes.withColumn("given", F.lit(given.first()[0]))
        given = materialize(_share_out(nodes, above, weights, path).select(*path, "given"))
        above = path
    return given


def mix_sources(documents: DataFrame, levels: list[str], weights: Mapping[tuple, float] | None = None,
                share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose documents so that tokens match the target weights of a source tree.

    ``levels`` are columns from the root down (null is a value of its own), or an
    expression's alias added before.  ``weights`` maps paths such as ("news",) or
    ("news", "en") to weights relative to their siblings; 1 where none is given, 0
    leaves a branch out.  The budget is ``share`` of all tokens, and no document
    is taken more than ``max_epochs`` times.

    Returns the documents with all their columns, ``tokens`` and ``epoch`` (1 up to
    how often the document is taken; these two replace columns of that name).
    Each leaf keeps within its budget by less than one document.  Identical rows are taken together.
    Documents without words cost nothing and come with their leaf's complete epochs.
    """
    key = F.xxhash64("doc_id", "text")
    rows = documents.withColumn("tokens", token_count())
    lean = materialize(rows.select(*levels, "tokens", key.alias("_key")))
    leaves = materialize(lean.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    given = budgets(leaves, levels, weights or {}, total * share, max_epochs)

    def joined(left: DataFrame, right: DataFrame, on: list[str], *more: str) -> DataFrame:
        same = [F.col(f"l.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in on]
        return left.alias("l").join(right.alias("r"), same).select("l.*", *[f"r.{c}" for c in more])

    # Complete epochs, and the tokens left for a last one.
    plan = joined(leaves, given, levels, "given").withColumn(
        "_whole", F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.greatest("tokens", F.lit(1)) + 1e-9)).otherwise(F.lit(0)))
    plan = materialize(plan.withColumn("_left", F.greatest(F.col("given") - F.col("_whole") * F.col("tokens"), F.lit(0.0))).withColumn(
        "_shift", F.lit(63) - F.least(F.ceil(F.log2(F.col("docs") / BUCKET_DOCUMENTS + 1)), F.lit(40)).cast("int")))
    plan = plan.select(*levels, "_whole", "_left", "_shift")

    # The last epoch's documents are those up to some place of its order.  Sums over
    # buckets of places find the bucket where the budget ends, and only its rows are sorted.
    place = F.xxhash64("_key", F.lit(seed), "_whole").bitwiseAND(F.lit((1 << 63) - 1))
    placed = joined(lean, plan, levels, "_whole", "_left", "_shift").withColumn("_place", place).withColumn(
        "_bucket", F.expr("shiftright(_place, _shift)"))
    sums = placed.groupBy(*levels, "_bucket").agg(F.sum("tokens").alias("_sum"), F.first("_left").alias("_left"), F.first("_shift").alias("_shift"))
    upto = Window.partitionBy(*levels).orderBy("_bucket")
    sums = sums.withColumn("_upto", F.sum("_sum").over(upto))
    ends = sums.where("_upto > _left").groupBy(*levels).agg(F.min_by(F.struct(
        F.col("_bucket"), (F.col("_left") - F.col("_upto") + F.col("_sum")).alias("_rest"),
        F.expr("shiftleft(_bucket, _shift) - 1").alias("_floor")), "_bucket").alias("_end")).select(*levels, "_end.*")
    ends = materialize(ends.withColumnRenamed("_bucket", "_at"))
    last = joined(placed, ends, levels, "_at", "_rest").where("_bucket = _at").withColumn(
        "_run", F.sum("tokens").over(Window.partitionBy(*levels).orderBy("_place")))
    last = last.where("_run <= _rest").groupBy(*levels).agg(F.max("_place").alias("_limit"))
    same = [F.col(f"e.`{c}`").eqNullSafe(F.col(f"x.`{c}`")) for c in levels]
    limits = ends.alias("e").join(last.alias("x"), same, "left").select(
        *[F.col(f"e.`{c}`") for c in levels], F.coalesce("x._limit", "e._floor").alias("_limit"))
    same = [F.col(f"p.`{c}`").eqNullSafe(F.col(f"m.`{c}`")) for c in levels]
    # A leaf whose budget never ends within an epoch has no limit there: without tokens left it takes no further one.
    plan = materialize(plan.alias("p").join(limits.alias("m"), same, "left").select(
        "p.*", F.coalesce("m._limit", F.lit(-1)).alias("_limit")))

    chosen = joined(rows.withColumn("_key", key), plan, levels, "_whole", "_limit")
    times = F.col("_whole") + F.when(place <= F.col("_limit"), 1).otherwise(0)
    return chosen.withColumn("_times", times).where("_times > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(1, CAST(_times AS INT))"))).drop("_key", "_whole", "_limit", "_times")


def domain(text: str = "text") -> Column:
    """Whether a text is laid out as a table or runs as prose."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), "tables").otherwise("prose")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table mixed by domain, language and source: prose nine to one, all languages and sources alike."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("domain", domain())
    mixed = mix_sources(documents, ["domain", "lang", "source"], {("prose",): 9.0, ("tables",): 1.0})
    return mixed.select("doc_id", "domain", "lang", "source", "tokens", "epoch")
