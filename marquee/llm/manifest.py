"""Merkle manifests: one digest for a dataset, and per row the proof that it belongs to it.

Rows are leaves.  Within each group, such as a source, every ``FAN`` consecutive nodes
become one parent, level by level, until a single node is left; the groups' last nodes
make the dataset's root in the same way.

Levels are concatenated strings.  A block of ``BLOCK`` aligned leaves keeps each of its
levels as one string of hex digests, so that parents are hashes of fixed-width
substrings and a node's siblings are the substrings beside it.  The blocks' last nodes
are the leaves of the next round, which is ``BLOCK`` times smaller, so no task ever
holds a whole level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

FAN, LEVELS = 3, 4
BLOCK = FAN**LEVELS
HEX = 64  # characters of a digest
LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = "struct<before:string,after:string>"


def leaf_hash(values: list[str | Column]) -> Column:
    """SHA-256, as hex, of a row's values: each its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    parts = []
    for value in values:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.expr(f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))")


def proof_hash(proof: str) -> Column:
    """SHA-256, as hex, of all siblings of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.expr(f"transform({proof}, step -> array(step.before, step.after))")), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place`` (a row's place within its ``group``, from 0) and ``total`` (the group's rows); no task sorts a whole group."""
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = materialize(nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumns(
        {"part": F.spark_partition_id(), "at": within}))
    runs = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = materialize(runs.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                   F.sum("n").over(Window.partitionBy("group")).alias("total")))
    return rows.join(runs, ["group", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _levels(leaves: str) -> str:
    """SQL: a block's levels, from its leaves up, as an array of strings.

    All ``LEVELS`` of them where the group goes on in further blocks, else those until one node is left.
    """
    parents = (f"array_join(transform(sequence(0, (length(level) - 1) div {FAN * HEX}), "
               f"i -> sha2(substring(level, i * {FAN * HEX} + 1, {FAN * HEX}), 256)), '')")
    add = f"transform(slice(x, -1, 1), level -> {parents})"
    return (f"aggregate(sequence(1, {LEVELS}), array({leaves}), "
            f"(x, k) -> IF(total > {BLOCK} OR length(x[size(x) - 1]) > {HEX}, concat(x, {add}), x))")


def _steps(levels: str, at: str) -> str:
    """SQL: the siblings, level by level, of the block's leaf number ``at``."""
    node = f"(CAST({at} AS INT) div CAST(pow({FAN}, k) AS INT))"
    run = f"({node} - {node} % {FAN})"
    return (f"transform(slice({levels}, 1, size({levels}) - 1), (level, k) -> named_struct("
            f"'before', substring(level, {run} * {HEX} + 1, ({node} - {run}) * {HEX}), "
            f"'after', substring(level, ({node} + 1) * {HEX} + 1, ({run} + {FAN - 1} - {node}) * {HEX})))")


def _blocks(nodes: DataFrame, carried: list[str]) -> tuple[DataFrame, DataFrame]:
    """Nodes (group, place, total, node and the ``carried`` columns) gathered into blocks, and the last node of each group.

    A block has its group, its ``leaves``, their ``levels``, and ``above``: the steps from its last node to the group's.
    """
    blocks = nodes.groupBy("group", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.first("total").alias("total"),
        F.sort_array(F.collect_list(F.struct(F.expr(f"place % {BLOCK}").alias("at"), "node", *carried))).alias("leaves"))
    blocks = materialize(blocks.withColumn("levels", F.expr(_levels("array_join(leaves.node, '')"))))
    tops = blocks.select("group", F.col("block").alias("place"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"),
                         F.element_at("levels", -1).alias("node"))
    if tops.where("total > 1").isEmpty():
        return blocks.withColumn("above", F.expr(f"CAST(array() AS array<{_STEP}>)")), tops.select("group", "node")
    higher, last = _blocks(tops, ["place"])
    above = materialize(_proofs(higher, ["place"]).select("group", F.col("place").alias("block"), F.col("proof").alias("above")))
    return blocks.join(above, ["group", "block"]), last


def _proofs(blocks: DataFrame, carried: list[str], *columns: str) -> DataFrame:
    """One row per leaf of the blocks: group, node, the ``carried`` columns, ``proof``, and ``columns`` of the block."""
    leaf = ", ".join(f"'{c}', leaf.`{c}`" for c in ["node", *carried])
    return blocks.select("group", *columns, F.expr(
        f"inline(transform(leaves, leaf -> named_struct({leaf}, 'proof', concat({_steps('levels', 'leaf.at')}, above))))"))


def merkle_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Proof of every leaf, in groups that are ordered by name (null first) and hold their leaves by ``order``.

    Input: columns ``leaf`` (a hex SHA-256, see ``leaf_hash``), ``group`` and ``order``; others are carried
    along.  Output, one row per input row: the input's columns, ``subroot`` (of the group), ``root`` and
    ``proof``: per level, the siblings before and after the node, with those of the groups at the end.
    Output columns that the input has already are replaced.

    Rows that share a place in the order come by their leaf.  No rows give no rows.  ``fold`` leads
    from a leaf and its proof to the root.
    """
    carried = [c for c in leaves.columns if c not in ("leaf", "subroot", "root", "proof")]
    # Private names, so that no column of the input clashes; a group's name sorts like itself, null before all.
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit("")).alias("group"),
        F.col("leaf").alias("node"), F.col(f"`{order}`").alias("by"),
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.monotonically_increasing_id().alias("tie"))
    # The sort samples its input first, so what it reads is written before: texts are hashed once.
    blocks, subroots = _blocks(_numbered(materialize(rows), ["by", "node", "tie"]).drop("by", "tie"), ["row"])
    groups = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), ["name"])
    groups, top = _blocks(groups, ["name"])
    root = top.first()  # one digest, or none without rows
    groups = materialize(_proofs(groups, ["name"]).select(
        F.col("name").alias("group"), F.col("node").alias("subroot"), F.col("proof").alias("beyond")))
    blocks = blocks.join(groups, "group").withColumn("above", F.concat("above", "beyond"))
    return _proofs(blocks, ["row"], "subroot").select(
        "row.*", F.col("node").alias("leaf"), "subroot", F.lit(root.node if root else None).cast("string").alias("root"), "proof")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the documents table, grouped by source: doc_id, source, leaf, subroot, root and proof."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return merkle_proofs(documents.select("doc_id", "source", leaf_hash(LEAF_FIELDS).alias("leaf")))
