"""What a refresh would change in the catalog reports, to be read before it is published."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.plans.export import REPORT_COLUMNS, REPORT_ROWS, report_set
from marquee.plans.refresh import both_versions
from marquee.session import job_dir, materialize, materialize_by

JOINED = ("title_basics", "title_ratings")  # tables that several reports join


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of both results with ``before`` and ``after``, how often each holds them.

    Nulls are equal and fractions are rounded to six decimals.  Rows are counted in every task before they are shuffled.
    """
    def counted(rows: DataFrame, old: int) -> DataFrame:
        values = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes]
        return rows.select(F.struct(*values).alias("row"), F.lit(old).alias("old"))
    both = counted(before, 1).union(counted(after, 0))
    return both.groupBy("row").agg(F.sum("old").alias("before"), F.sum(1 - F.col("old")).alias("after"))


def report_changes(tables: dict[str, DataFrame], delivery_lines: DataFrame, folder: str) -> DataFrame:
    """Compare every report over ``tables`` with the same report after merging the deliveries.

    Writes the rows that differ to ``<folder>/<report>``, replacing earlier output: ``row``, ``change`` (added or
    removed) and ``copies``.  Exact copies of a table's row are taken once on both sides.
    """
    spark = delivery_lines.sparkSession

    def versions(table: str) -> DataFrame:
        rows = both_versions(tables[table], delivery_lines, table).where(REPORT_ROWS.get(table, "true")).select(
            *REPORT_COLUMNS[table], "before", "after")
        return materialize_by(rows, "tconst") if table in JOINED else materialize(rows)

    with ThreadPoolExecutor(max_workers=4) as pool:  # several reports read each table
        both = dict(zip(tables, pool.map(versions, tables)))
    old, new = ({t: df.where(version).drop("before", "after") for t, df in both.items()} for version in ("before", "after"))
    old_reports, new_reports = report_set(old), report_set(new)
    totals = {name: Observation() for name in old_reports}

    def write(name: str) -> None:
        more = F.col("after") - F.col("before")
        rows = row_changes(old_reports[name], new_reports[name]).observe(
            totals[name], *[F.coalesce(F.sum(c), F.lit(0)).alias(alias) for c, alias in (
                (F.col("before"), "rows_before"), (F.col("after"), "rows_after"),
                (F.greatest(more, F.lit(0)), "added"), (F.greatest(-more, F.lit(0)), "removed"))])
        rows.where(more != 0).select("row", F.when(more > 0, "added").otherwise("removed").alias("change"), F.abs(more).alias(
            "copies")).write.mode("overwrite").parquet(f"{folder}/{name.removesuffix('.csv')}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, totals))
    return spark.createDataFrame([(name, *[seen.get[c] for c in ("rows_before", "rows_after", "added", "removed")])
                                  for name, seen in totals.items()],
                                 "report string, rows_before bigint, rows_after bigint, added bigint, removed bigint")


def run_report_changes_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return report_changes(c.bind_all(), c.delivery_lines, job_dir(spark, "report_changes"))
