"""Grouped counts and rating summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k


def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Rows per key (partial aggregation on the map side, then one shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def leaderboard(
    facts: DataFrame,
    key: str,
    labels: DataFrame,
    label_key: str,
    label_cols: list[str],
    alias: str,
    n: int,
    *,
    how: str = "inner",
    limit_first: bool = False,
    out_key: str | None = None,
) -> DataFrame:
    """Count facts per key, attach labels and keep the top n by count, then key.

    The count is aggregated before the join, so only one row per key meets the
    label table.  With ``limit_first`` the top n keys are chosen among all keys
    before labels are attached (orphans then take a slot and vanish in an
    inner join).  The label table is first cut down to the head's keys with a
    semi-join against the broadcast n-row head, so the final lookup joins two
    tables of at most n rows whatever the join type.
    """
    out_key = out_key or key
    counts = count_by(facts, key, alias)
    lab = labels.select(F.col(label_key).alias(key), *label_cols)
    if limit_first:
        head = top_k(counts, [F.col(alias).desc(), F.col(key)], n)
        wanted = lab.join(head.select(key), key, "left_semi")
        joined = head.join(wanted, key, how)
        return joined.select(F.col(key).alias(out_key), alias, *label_cols).orderBy(
            F.col(alias).desc(), F.col(out_key)
        )
    joined = counts.join(lab, key, how)
    return top_k(joined, [F.col(alias).desc(), F.col(key)], n).select(
        F.col(key).alias(out_key), alias, *label_cols
    )


def rating_summary(df: DataFrame, group: str, measure: str, names=("avg", "count", "min", "max")) -> DataFrame:
    """Mean, row count (NULL measures included), min and max per group."""
    a, c, lo, hi = names
    return df.groupBy(group).agg(
        F.avg(measure).alias(a),
        F.count(F.lit(1)).alias(c),
        F.min(measure).alias(lo),
        F.max(measure).alias(hi),
    )
