"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart, so a cosine threshold is a
distance epsilon.  Vectors are projected on the leading principal directions
(projections never lengthen distances), sorted by their epsilon-wide grid cells
on these, and cut into blocks.  Pairs of sequence intervals are then split again
and again, and a pair is dropped as soon as the bounding boxes of its intervals
lie more than epsilon apart.  Only the remaining pairs of blocks are compared,
by exact matrix products in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components
from marquee.session import materialize

LEADING, BLOCK_ROWS, FAN = 6, 512, 8


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of v and v v' per vector length, one row each."""
    sums: dict[int, list] = {}
    for batch in batches:
        sizes = batch.column(1).to_numpy(zero_copy_only=False)
        for d in np.unique(sizes):
            part = _matrix(batch.column(0).filter(pa.array(sizes == d)))
            total = sums.setdefault(int(d), [0, 0.0, 0.0])
            total[0] += len(part)
            total[1] = total[1] + part.sum(axis=0)
            total[2] = total[2] + part.T @ part
    for d, (n, s, ss) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([d]), pa.array([n]), _lists(s[None]), _lists(ss.reshape(1, -1))], ["dim", "n", "s", "ss"])


def _principal(unit: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length (columns of a matrix)."""
    rows = unit.select("v", F.size("v").alias("dim")).mapInArrow(
        _moments, "dim bigint, n bigint, s array<double>, ss array<double>").collect()
    out = {}
    for d in {r.dim for r in rows}:
        n = sum(r.n for r in rows if r.dim == d)
        mean = sum(np.array(r.s) for r in rows if r.dim == d) / n
        second = sum(np.array(r.ss) for r in rows if r.dim == d).reshape(d, d) / n
        out[d] = np.linalg.eigh(second - np.outer(mean, mean))[1][:, ::-1][:, :LEADING]
    return out


def _project(directions: dict[int, np.ndarray]):
    """Adds ``p``: positions on the leading directions, and the length of what they leave."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy(zero_copy_only=False)
            for d in np.unique(sizes):
                part = batch.filter(pa.array(sizes == d))
                v = _matrix(part.column(4))
                p = np.zeros((len(v), LEADING + 1))
                lead = v @ directions[int(d)]
                p[:, : lead.shape[1]] = lead
                p[:, LEADING] = np.sqrt(np.maximum(0, (v * v).sum(axis=1) - (lead * lead).sum(axis=1)))
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(p)], ["node", "grp", "copies", "dim", "v", "p"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into blocks of one group: positions, vectors and bounding box in one row."""
    from pyspark import TaskContext

    task, made = TaskContext.get().partitionId(), 0

    def block(rows: pa.Table) -> pa.RecordBatch:
        nonlocal made
        made += 1
        p, v = _matrix(rows["p"].combine_chunks()), _matrix(rows["v"].combine_chunks())
        return pa.RecordBatch.from_arrays([
            pa.array([(task << 32) + made]), pa.array([rows["grp"][0].as_py()], pa.string()), _lists(p.min(axis=0)[None]),
            _lists(p.max(axis=0)[None]), _lists(rows["node"].to_numpy()[None]), _lists(rows["copies"].to_numpy()[None]),
            pa.array([v.tobytes()], pa.binary())], ["block", "grp", "lo", "hi", "nodes", "copies", "vectors"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.num_rows:
            groups = held["grp"].to_numpy()
            end = int(np.argmax(groups != groups[0])) or len(groups)
            if end == len(groups) and end < BLOCK_ROWS:
                break
            end = min(end, BLOCK_ROWS)
            yield block(held.slice(0, end))
            held = held.slice(end)
    if held is not None and held.num_rows:
        yield block(held)


def _compare(cosine: float):
    """Compare the vectors of two blocks: link counts per node, and edges that span the links found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                a, b = np.array(r["nodes_a"]), np.array(r["nodes_b"])
                va = np.frombuffer(r["vectors_a"]).reshape(len(a), -1)
                vb = np.frombuffer(r["vectors_b"]).reshape(len(b), -1)
                if va.shape[1] != vb.shape[1]:
                    continue
                linked = va @ vb.T >= cosine
                own = r["block_a"] == r["block_b"]
                if own:
                    np.fill_diagonal(linked, False)
                count_a, count_b = linked @ np.array(r["copies_b"]), linked.T @ np.array(r["copies_a"])
                # Smallest node reachable within this pair of blocks, spread until nothing changes.
                label_a, label_b, big = a.copy(), b.copy(), np.iinfo(np.int64).max
                rows, cols = np.flatnonzero(count_a), np.flatnonzero(count_b)
                near = linked[np.ix_(rows, cols)]
                while len(rows):
                    new_b = np.minimum(label_b[cols], np.where(near, label_a[rows][:, None], big).min(axis=0))
                    new_a = np.minimum(label_a[rows], np.where(near, new_b[None], big).min(axis=1))
                    same = (new_a == label_a[rows]).all() and (new_b == label_b[cols]).all()
                    label_a[rows], label_b[cols] = new_a, new_b
                    if same:
                        break
                nodes, counts, labels = a[rows], count_a[rows], label_a[rows]
                if not own:
                    nodes, counts, labels = (np.concatenate(x) for x in (
                        (nodes, b[cols]), (counts, count_b[cols]), (labels, label_b[cols])))
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()),
                                                  pa.array(labels, pa.int64())], ["node", "links", "root"])
    return run


def _block_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (block_a, block_b) of one group whose bounding boxes lie within ``epsilon``.

    ``boxes`` holds each block's place ``i`` in its group's sequence.  Intervals
    of FAN times as many blocks are built level by level; the recursion starts
    with each group's whole sequence and joins only the parts of pairs that stay.
    """
    low = F.array(*[F.min(F.col("lo")[k]) for k in range(LEADING + 1)]).alias("lo")
    high = F.array(*[F.max(F.col("hi")[k]) for k in range(LEADING + 1)]).alias("hi")
    levels = [boxes.select("grp", "i", "lo", "hi")]
    while levels[-1].agg(F.max("i")).first()[0]:
        levels.append(materialize(levels[-1].groupBy("grp", F.expr(f"i div {FAN}").alias("i")).agg(low, high)))
    pairs = levels[-1].select("grp", F.col("i").alias("a"), F.col("i").alias("b"))
    apart = F.expr("aggregate(zip_with(zip_with(lo_a, hi_b, (x, y) -> x - y), zip_with(lo_b, hi_a, (x, y) -> x - y), "
                   "(x, y) -> greatest(x, y, 0D)), 0D, (s, d) -> s + d * d)")
    for level in reversed(levels[:-1]):
        part = level.withColumn("up", F.expr(f"i div {FAN}"))
        pairs = pairs.join(part.select("grp", F.col("up").alias("a"), F.col("i").alias("ia"), F.col("lo").alias("lo_a"),
                                       F.col("hi").alias("hi_a")), ["grp", "a"])
        pairs = pairs.join(part.select("grp", F.col("up").alias("b"), F.col("i").alias("ib"), F.col("lo").alias("lo_b"),
                                       F.col("hi").alias("hi_b")), ["grp", "b"])
        pairs = materialize(pairs.where((F.col("ia") <= F.col("ib")) & (apart <= epsilon ** 2 + 1e-9)).select(
            "grp", F.col("ia").alias("a"), F.col("ib").alias("b")))
    return pairs


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group them by links.

    Input columns: vec_id (integer), embedding (array of numbers), label; others
    are ignored.  Output, one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable), kept (vec_id =
    component_id).  Vectors that are null, empty, zero or hold null or non-finite
    components, and those without label or vec_id, link with nothing.  Rows that share
    a vec_id count as one vector with the links of all its rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("grp"),
                          F.col("embedding").cast("array<double>").alias("v"))
    peak = F.expr("aggregate(v, 0D, (s, x) -> greatest(s, abs(x)))")
    usable = F.expr("vec_id IS NOT NULL AND grp IS NOT NULL AND size(v) > 0 AND "
                    "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    # Dividing by the largest component first keeps squares of extreme values finite.
    good = rows.where(usable).withColumn("peak", peak).where("peak > 0").withColumn(
        "v", F.expr("transform(v, x -> x / peak)")).withColumn(
        "norm", F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))
    good = materialize(good.select("vec_id", "grp", F.expr("transform(v, x -> x / norm)").alias("v")))
    # Copies are one node that counts as many times; they never meet in a join.
    nodes = materialize(good.groupBy("grp", "v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    directions = _principal(nodes)
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    projected = nodes.select("node", "grp", "copies", F.size("v").alias("dim"), "v").mapInArrow(
        _project(directions), "node bigint, grp string, copies bigint, dim int, v array<double>, p array<double>")
    cells = [F.floor(F.col("p")[k] / max(epsilon, 1e-6)).alias(f"c{k}") for k in range(LEADING)]
    order = ["grp", "dim", *[f"c{k}" for k in range(LEADING)], "node"]
    blocks = materialize(materialize(projected.select("*", *cells)).repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.concat_ws(":", "grp", "dim").alias("grp"), "node", "copies", "v", "p").mapInArrow(
        _cut, "block bigint, grp string, lo array<double>, hi array<double>, nodes array<bigint>, "
              "copies array<bigint>, vectors binary"))
    boxes = materialize(blocks.select("block", "grp", "lo", "hi").withColumn(
        "i", F.row_number().over(Window.partitionBy("grp").orderBy("block")) - 1))
    pairs = _block_pairs(boxes, epsilon)
    for side in ("a", "b"):
        pairs = pairs.join(boxes.select("grp", F.col("i").alias(side), F.col("block").alias(f"block_{side}")), ["grp", side])
    pairs = pairs.select("block_a", "block_b")
    for side in ("a", "b"):
        pairs = pairs.join(blocks.select(F.col("block").alias(f"block_{side}"), *[
            F.col(c).alias(f"{c}_{side}") for c in ("nodes", "copies", "vectors")]), f"block_{side}")
    found = materialize(pairs.mapInArrow(_compare(cosine), "node bigint, links bigint, root bigint"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = materialize(nodes.join(links, "node", "left").join(components, "node", "left").select(
        "grp", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    known = good.join(placed, ["grp", "v"]).select("vec_id", "n_links", "component_id")
    lone = rows.where(~F.coalesce(usable & (peak > 0), F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(lone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
