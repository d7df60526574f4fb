"""MinHash near-duplicate detection by a multi-index Hamming join.

Each document's set of word shingles is signed with ``POSITIONS`` minimum hashes
of ``BITS`` bits.  Two documents of Jaccard similarity s agree at each position
with probability s or barely more.  The signature is cut into ``CHUNKS`` chunks of ``CHUNK``
positions; by the pigeonhole principle two signatures that differ at no more
than ``2 * CHUNKS - 1`` positions have a chunk with at most one difference, so
each chunk is indexed once per position left out.  At similarity 0.85 a pair
misses every bucket with probability 3e-6, and less above it.  Two sketches per node
then rule out most pairs that are not close.  One has
``SKETCH_BITS`` one-bit minimum hashes; a pair of that similarity fails it with
probability 1e-6.  The other has the parity of the shingles that fall on each of
128 bits: two sets never differ there in more bits than in shingles, so it loses
nothing and tells short texts apart.  Pairs found are confirmed on the full shingle sets.

Large groups never form all their pairs.  Documents with equal sets are one node.
Within a bucket, every node is first compared with the bucket's smallest.  Nodes
that are then still outside the smallest one's component are compared with the
bucket's other nodes of different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import mix, shingle_sets, word_runs
from marquee.operators.graph import connected_components
from marquee.session import materialize, materialize_only

CHUNKS, CHUNK = 7, 5
POSITIONS = CHUNKS * CHUNK
BITS = 11
SKETCH_BITS = 128
CARRIED = ["sketch_a", "sketch_b", "parity_a", "parity_b", *(f"chunk_{c}" for c in range(CHUNKS))]
# Per bucket slot: the chunk it reads, and a mask that leaves one of its positions out.
_SLOTS = [(f"chunk_{k // CHUNK}", (1 << CHUNK * BITS) - 1 & ~((1 << BITS) - 1 << k % CHUNK * BITS)) for k in range(POSITIONS)]
_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(0, 1 << 64, POSITIONS + SKETCH_BITS, dtype=np.uint64) | np.uint64(1)
_FLIP = _rng.integers(0, 1 << 64, POSITIONS + SKETCH_BITS, dtype=np.uint64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, words in word_runs(batch.column(1)):
                values, bounds = shingle_sets(words, width)
                sizes = np.diff(bounds)
                chunks = np.zeros((CHUNKS, end - row), np.uint64)
                sketch = np.zeros((4, end - row), np.uint64)
                set_a, set_b = np.zeros(end - row, np.uint64), np.zeros(end - row, np.uint64)
                full = sizes > 0
                at = bounds[:-1][full]
                if len(at):
                    for k in range(POSITIONS):  # mixed, as the leading bits of a long text's minimum are all zero
                        lowest = np.minimum.reduceat((values ^ _FLIP[k]) * _MULTIPLY[k], at)
                        chunks[k // CHUNK, full] |= mix(lowest) >> np.uint64(64 - BITS) << np.uint64(k % CHUNK * BITS)
                    for k in range(SKETCH_BITS):
                        lowest = np.minimum.reduceat((values ^ _FLIP[POSITIONS + k]) * _MULTIPLY[POSITIONS + k], at)
                        sketch[k % 2, full] |= (mix(lowest) & np.uint64(1)) << np.uint64(k // 2)
                    spread = mix(values)
                    bit = np.uint64(1) << (spread & np.uint64(63))
                    for half in (0, 1):
                        sketch[2 + half, full] = np.bitwise_xor.reduceat(np.where(spread >> np.uint64(63) == half, bit, 0), at)
                    set_a[full] = np.add.reduceat(spread, at)
                    set_b[full] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), at)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, end - row), pa.array(sizes, pa.int64()), pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)), *map(pa.array, sketch.view(np.int64)), *map(pa.array, chunks.view(np.int64))],
                    ["doc_id", "n_shingles", "set_a", "set_b", *CARRIED])
    return run


def _index(nodes: DataFrame) -> DataFrame:
    """(bucket, node): each node's slots, each with the slot's chunk without the position left out."""
    buckets = [f"({chunk} & {mask}L) + {slot << CHUNK * BITS}L" for slot, (chunk, mask) in enumerate(_SLOTS)]
    return nodes.select(F.explode(F.expr(f"array({', '.join(buckets)})")).alias("bucket"), "node")


def _first_shared(left: str, right: str) -> str:
    """SQL: the join's bucket is the first that the two nodes share."""
    shared = " ".join(f"WHEN ({left}.{chunk} ^ {right}.{chunk}) & {mask}L = 0 THEN {slot}"
                      for slot, (chunk, mask) in enumerate(_SLOTS))
    return f"shiftright({left}.bucket, {CHUNK * BITS}) = CASE {shared} END"


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, words in word_runs(batch.column(1)):
                values, bounds = shingle_sets(words, width)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, end - row),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))],
                    ["node", "shingles"])
    return run


def _close(left: str, right: str, percent: int) -> str:
    """SQL: set sizes and parities allow the similarity, and one-bit hashes differ at most 5.2 deviations above their mean."""
    rate = (1 - percent / 100) / 2
    most = int(SKETCH_BITS * rate + 5.2 * (SKETCH_BITS * rate * (1 - rate)) ** 0.5)
    return (f"100 * least({left}.n, {right}.n) >= {percent} * greatest({left}.n, {right}.n) AND "
            f"{100 + percent} * (bit_count({left}.parity_a ^ {right}.parity_a) + bit_count({left}.parity_b ^ {right}.parity_b)) "
            f"<= {100 - percent} * ({left}.n + {right}.n) AND "
            f"bit_count({left}.sketch_a ^ {right}.sketch_a) + bit_count({left}.sketch_b ^ {right}.sketch_b) <= {most}")


def _confirmed(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = materialize(documents.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
                       .mapInArrow(_sets(width), "node bigint, shingles array<bigint>"))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    Input columns: doc_id (integer), text; others are ignored.  Output, one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id reachable
    over links), kept (doc_id = component_id).

    Null and empty texts have no shingles and link with nothing.  Rows that
    share a doc_id count as one document.  A row without doc_id takes the
    component of documents with its very text, else null, and then stays.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialize(documents.mapInArrow(
        _sign(width), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                      + ", ".join(f"{c} bigint" for c in CARRIED)))
    same = ["n_shingles", "set_a", "set_b"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in CARRIED]))
    nodes = classes.where("node IS NOT NULL").select("node", F.col("n_shingles").cast("int").alias("n"), *CARRIED)

    # Only (bucket, node) rows are shuffled until it is known which buckets hold several nodes.
    index = _index(nodes)
    buckets = materialize(index.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = materialize(index.join(buckets, "bucket").where("node != first"))
    sketches = nodes.select("node", "n", *CARRIED[:4])

    def linked(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those that are close by their sketches and similar by their full sets."""
        for side in ("a", "b"):
            pairs = pairs.join(sketches.select(F.col("node").alias(side), F.struct("n", *CARRIED[:4]).alias(f"of_{side}")), side)
        return confirmed(pairs.where(_close("of_a", "of_b", percent)).select("a", "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Full sets are about as large as the texts, so they are removed once the pairs are known."""
        return materialize_only(spark, lambda: _confirmed(documents, materialize(pairs), width, percent))

    def connected(pairs: DataFrame) -> DataFrame:
        return materialize_only(spark, lambda: connected_components(pairs))

    def placed(rows: DataFrame, node: str, component: str) -> DataFrame:
        labels = components.select(F.col("node").alias(node), F.col("component").alias(component))
        return rows.join(labels, node, "left").withColumn(component, F.coalesce(component, node))

    # A node meets the smallest of its buckets' first nodes, then those that this has not connected it with.
    links = linked(members.groupBy("node").agg(F.min("first").alias("a")).select("a", F.col("node").alias("b")))
    components = connected(links)
    apart = placed(placed(members.select("first", "node").distinct(), "first", "whole"), "node", "component").where("whole != component")
    apart = linked(apart.select(F.col("first").alias("a"), F.col("node").alias("b")))
    if not apart.isEmpty():
        links = links.unionByName(apart)
        components = connected(links)

    # What this leaves open: nodes outside the component of their bucket's first node.
    crowded = placed(placed(members.where("size > 2"), "first", "whole"), "node", "component")
    crowded = materialize(crowded.select("bucket", "node", "component", (F.col("component") != F.col("whole")).alias("outside")))
    open_buckets = materialize(crowded.where("outside").select("bucket").distinct())
    crowded = materialize(crowded.join(open_buckets, "bucket", "left_semi").join(nodes, "node"))
    rest = crowded.alias("l").join(crowded.where("outside").alias("r"), F.expr(" AND ".join(
        ["l.bucket = r.bucket", "l.component != r.component", _close("l", "r", percent), _first_shared("l", "r")])))
    rest = materialize(rest.select(F.expr("least(l.node, r.node)").alias("a"), F.expr("greatest(l.node, r.node)").alias("b")).distinct())
    if not rest.isEmpty():
        more = confirmed(rest)
        if not more.isEmpty():
            components = connected(links.unionByName(more))

    placed_classes = materialize(classes.join(components, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component")))
    out = signed.select("doc_id", *same).join(placed_classes, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that ``near_duplicates`` keeps: one of each group.

    Of rows that share a doc_id one stays.  Rows without doc_id cannot be told apart and all stay.
    """
    groups = materialize_only(documents.sparkSession, lambda: near_duplicates(documents, width, percent).select(
        "doc_id", "kept").where("doc_id IS NOT NULL"))
    dropped = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept").select("doc_id")
    repeated = materialize(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    rest = documents.join(materialize(dropped), "doc_id", "left_anti")
    if not repeated.isEmpty():
        once = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        rest = rest.join(repeated, "doc_id", "left_anti").unionByName(once)
    return rest.select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=85)
