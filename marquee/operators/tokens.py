"""One row per item of a comma-separated list column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import split_list


def explode_tokens(
    df: DataFrame,
    column: str,
    alias: str,
    *,
    keep: list[str] | None = None,
    position: str | None = None,
    only: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Explode ``column`` into one row per token, named ``alias``.

    keep: columns to carry along (default: all but ``column``).
    position: if set, also emit the 1-based place of the token under that name.
    only: keep just the tokens equal to this value.  A cheap substring test on
        the raw list runs first, so rows that cannot match are dropped before
        the generator (Catalyst does not derive that guard by itself).
    distinct: emit each distinct token of a row once.
    A NULL list gives no rows; empty and repeated tokens are kept unless ``distinct``.
    """
    cols = keep if keep is not None else [c for c in df.columns if c != column]
    src = df
    if only is not None:
        src = src.where(F.col(column).contains(only))
    items = split_list(column)
    if distinct:
        items = F.array_distinct(items)
    if position:
        out = src.select(*cols, F.posexplode(items).alias("_pos", alias))
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
        out = out.select(*cols, position, alias)
    else:
        out = src.select(*cols, F.explode(items).alias(alias))
    if only is not None:
        out = out.where(F.col(alias) == only)
    return out
