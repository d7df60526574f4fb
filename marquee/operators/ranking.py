"""Ranks, deterministic limits and per-group top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def top_k(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows in ``order`` (a total order: include a unique tie-break).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps only
    its own n best rows, so no full sort or large shuffle happens.
    """
    if n is None or n < 0:
        raise ValueError("limit must be a non-negative integer")
    return df.orderBy(*_cols(order)).limit(n)


def dense_rank_desc(
    df: DataFrame,
    group: str,
    measure: str,
    alias: str,
    *,
    nulls_last: bool = True,
) -> DataFrame:
    """Gapless rank of ``measure``, largest first, within ``group``.

    A window over the raw rows would sort a whole group in one task, and one
    title type or genre can hold most rows.  A dense rank depends only on the
    distinct values, so the window runs over distinct (group, measure) pairs,
    which is small, and the rank is joined back null-safely (a NULL group or
    NULL measure is a value of its own).  The input is evaluated twice (for
    the levels and for the rows); that costs a second pass of cheap map-side
    work, where a plain window would sort the hottest group in a single task.
    """
    order = F.col("_m").desc_nulls_last() if nulls_last else F.col("_m").desc_nulls_first()
    levels = (
        df.select(F.col(group).alias("_g"), F.col(measure).alias("_m"))
        .distinct()
        .withColumn(alias, F.dense_rank().over(Window.partitionBy("_g").orderBy(order)).cast("int"))
    )
    cond = F.col(group).eqNullSafe(F.col("_g")) & F.col(measure).eqNullSafe(F.col("_m"))
    return df.join(levels, cond, "inner").drop("_g", "_m")


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list,
    k: int,
    alias: str = "rank",
) -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k under ``alias``.

    A ``row_number() <= k`` filter lets Spark insert a WindowGroupLimit below
    the shuffle, so each task forwards at most k rows per group: a hot group
    never ships all its rows to one task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(alias, F.row_number().over(w).cast("int")).where(F.col(alias) <= k)


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in ``order``, without a window.

    ``min(struct(order keys, payload))`` is a plain aggregate, so it gets a
    partial (map-side) step: each task reduces a hot group to one row before
    the shuffle.  Order keys must be ascending expressions.
    """
    payload = [c for c in df.columns if c not in group]
    keyed = df.select(*group, F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *payload).alias("_s"))
    best = keyed.groupBy(*group).agg(F.min("_s").alias("_s"))
    return best.select(*group, *[F.col("_s")[c].alias(c) for c in payload])
