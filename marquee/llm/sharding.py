"""Sharding along a Hilbert curve.

Size, language and source of each document are quantised to 32 steps each and
placed on a three-dimensional Hilbert curve.  Documents are sorted by their place
and cut into equal runs.  Neighbours on the curve are alike in every dimension,
so each shard covers a small box of metadata, and readers skip shards by any of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize, materialize_only

BITS = 5


def hilbert_index(dimensions: list[str], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of whole numbers below 2**bits, one per column of ``dimensions``.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the
    rotations from the highest bit down, take the Gray code, interleave the bits.
    """
    n = len(dimensions)
    start = f"array({', '.join(f'CAST({d} AS BIGINT)' for d in dimensions)})"
    # Step s looks at one bit of dimension s % n; "low" masks the bits below it.
    i, low = f"x[s % {n}]", f"(shiftleft(1L, {bits - 1} - CAST(s div {n} AS INT)) - 1)"
    turn = (f"transform(x, (v, j) -> CASE WHEN {i} & ({low} + 1) != 0 THEN IF(j = 0, v ^ {low}, v) "
            f"WHEN j = 0 OR j = s % {n} THEN v ^ ((x[0] ^ {i}) & {low}) ELSE v END)")
    turned = f"aggregate(sequence(0, {(bits - 1) * n - 1}), {start}, (x, s) -> {turn})"
    gray = f"transform(array({turned}), x -> transform(x, (v, j) -> aggregate(slice(x, 1, j + 1), 0L, (a, b) -> a ^ b)))[0]"
    flip = (f"aggregate(sequence(1, {bits - 1}), 0L, (t, q) -> IF(x[{n - 1}] & shiftleft(1L, q) != 0, "
            "t ^ (shiftleft(1L, q) - 1), t))")
    place = (f"aggregate(sequence(0, {bits * n - 1}), 0L, (h, s) -> h * 2 + "
             f"(shiftright(x[s % {n}] ^ {flip}, {bits - 1} - CAST(s div {n} AS INT)) & 1))")
    return F.expr(f"transform(array({gray}), x -> {place})[0]")


def _steps(rows: DataFrame, column: str) -> DataFrame:
    """Quantise a category: (value, step), where each step holds about as many rows in the order of values."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return materialize(counts.select(F.col(column).alias("_value"), F.floor(
        before * (1 << BITS) / F.sum("_n").over(Window.partitionBy())).alias("_step")))


def measured(documents: DataFrame, *carried: str) -> DataFrame:
    """doc_id, lang, source, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``text_key`` (a 64-bit hash)."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", "lang", "source", (F.octet_length(text).cast("bigint") + 1).alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"), *carried)


def _in_order(rows: DataFrame) -> DataFrame:
    """Adds ``_row``, the place in the order of the curve from 0 on, and ``_all``, the number of rows, to rows that ``measured`` makes."""
    text = ["size", "text_crc32", "text_key"]
    groups = rows.groupBy(*text).agg(F.min("lang").alias("_lang"), F.min("source").alias("_source"))
    for column in ("_lang", "_source"):
        steps = _steps(rows, column[1:]).select(F.col("_value").alias(f"{column}_v"), F.col("_step").alias(f"{column}_step"))
        groups = groups.join(steps, F.col(column).eqNullSafe(F.col(f"{column}_v")), "left")
    groups = groups.withColumn("_size_step", F.least(F.floor(F.log2("size")), F.lit((1 << BITS) - 1)))
    groups = materialize(groups.select(*text, hilbert_index(["_size_step", "_lang_step", "_source_step"]).alias("_place")))

    order = ["_place", "text_key", "doc_id", "lang", "source"]  # rows alike in all of these are neighbours
    ordered = materialize(rows.join(groups, text).repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}))
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = materialize(parts.select("_part", before.alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all")))
    return ordered.join(F.broadcast(parts), "_part").withColumn(  # a row per partition
        "_row", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before", "_place")


def _cut(shards: int) -> list[Column]:
    """``shard`` and ``slot`` of rows with ``_row`` and ``_all``."""
    shard = f"CAST(_row * {shards} div _all AS INT)"
    return [F.expr(shard).alias("shard"), F.expr(f"_row - ({shard} * _all + {shards - 1}) div {shards}").alias("slot")]


def place_on_curve(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Adds ``shard`` and ``slot`` (place in the shard, from 0 without gaps) to rows that ``measured`` makes.

    Shards' row counts differ by at most one.  Rows of equal text take the smallest language and source among
    them, so they stay side by side.  Null counts as a category of its own and a null text as an empty one.
    """
    return _in_order(rows).select(*rows.columns, *_cut(shards))


def hilbert_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every row to one of ``shards`` shards whose row counts differ by at most one.

    Needs doc_id, text, lang and source.  Returns the rows with all their columns, and ``shard`` and ``slot`` as
    ``place_on_curve`` gives them; columns of these two names are replaced.  The rows are read twice, so
    ``documents`` must give the same ones each time, as a table does.
    """
    # Only slim rows are put in order.  Texts move once, to meet their places, and are not copied before.  Rows alike in
    # all that decides their place are neighbours there, so they share a key and take the places from their first one on.
    known = ["doc_id", "lang", "source"]
    keys = [F.xxhash64(F.lit(seed), F.coalesce("text", F.lit("")), *known, *map(F.isnull, known)).alias(name)
            for seed, name in enumerate(("_key", "_check"))]
    slim = documents.select("text", *known, *keys)
    places = materialize_only(documents.sparkSession, lambda: _in_order(materialize(measured(slim, "_key", "_check"))).groupBy(
        "_key", "_check").agg(F.min("_row").alias("_first"), F.first("_all").alias("_all")))
    alike = Window.partitionBy("_key", "_check").orderBy("_check")
    rows = documents.drop("shard", "slot").select(F.struct("*").alias("document"), *keys).withColumn("_nth", F.row_number().over(alike))
    return rows.join(places, ["_key", "_check"]).withColumn("_row", F.col("_first") + F.col("_nth") - 1).select(
        "document.*", *_cut(shards))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, from its metadata alone: texts are read once and never shuffled."""
    return place_on_curve(materialize(measured(spark.read.parquet(f"{tables_dir}/documents.parquet")))).select(
        F.col("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
