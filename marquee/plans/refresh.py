"""Refreshing all seven catalog tables from what was delivered, as one change.

A refresh writes every table into a new version folder and then appends one commit
record that names it.  Readers follow the newest record, so they see either the old
catalog or the whole new one, wherever a refresh stops; a rerun writes a version of its own.

    <catalog_dir>/versions/<version>/<table>      the refreshed tables
    <catalog_dir>/versions/<version>/quarantine   malformed lines with their reason
    <catalog_dir>/commits                         one record per finished version
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog
from marquee.plans.deliveries import ORDERED_KEYS
from marquee.session import job_dir
from marquee.sources.deliveries import well_formed_updates

COMMIT = "number bigint, version string"


def _matched(base: DataFrame, delivery_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a table (_old) beside the newest delivery of their key (_new) and what it does to them (change); malformed lines."""
    names = schemas.TABLES[table].fieldNames()
    keys = ORDERED_KEYS.get(table, names[:1])
    values = [c for c in names if c not in keys]
    good, bad = well_formed_updates(delivery_lines, table)
    if len(keys) > 1:  # a number that is part of the key must be there
        lost = good.where(F.col(keys[1]).isNull()).select("path", "line_no", F.lit("bad_key").alias("reason"))
        good, bad = good.where(F.col(keys[1]).isNotNull()), bad.unionByName(lost)
    newest = good.groupBy(*keys).agg(F.max(F.struct("delivery_date", "received_at", "path", "line_no", *values)).alias("_new"))
    # Sent to their keys first, rows need not move again to drop copies and to meet their deliveries.
    old = base.select(*names).repartition(*keys).distinct().select(*keys, F.struct(*values).alias("_old"))
    both = old.join(newest.select(*keys, F.struct(*[F.col(f"_new.{c}") for c in values]).alias("_new")), keys, "full")
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old")), "kept")
              .otherwise("changed"))
    return both.withColumn("change", change), bad


def _columns(both: DataFrame, table: str, row: Column) -> list[Column]:
    """The table's columns, those outside the key taken from ``row``."""
    values = both.schema["_old"].dataType.names
    return [row[c].alias(c) if c in values else F.col(c) for c in schemas.TABLES[table].fieldNames()]


def merge_table(base: DataFrame, delivery_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """One table with its delivered rows merged in, and its malformed lines (path, line_no, reason).

    The newest delivery of a key replaces the whole row: latest date folder, then arrival, path and line number.
    ``change`` says what became of each row: kept, changed or inserted.  Exact copies in ``base`` are taken once.
    """
    both, bad = _matched(base, delivery_lines, table)
    return both.select(*_columns(both, table, F.coalesce("_new", "_old")), "change"), bad


def both_versions(base: DataFrame, delivery_lines: DataFrame, table: str) -> DataFrame:
    """The rows of a table before and after ``merge_table``; ``before`` and ``after`` say which of the two have a row."""
    both, _ = _matched(base, delivery_lines, table)
    versions = F.expr("""CASE change
        WHEN 'kept' THEN array(named_struct('row', _old, 'before', true, 'after', true))
        WHEN 'inserted' THEN array(named_struct('row', _new, 'before', false, 'after', true))
        ELSE array(named_struct('row', _old, 'before', true, 'after', false),
                   named_struct('row', _new, 'before', false, 'after', true)) END""")
    return both.withColumn("_v", F.explode(versions)).select(*_columns(both, table, F.col("_v.row")), "_v.before", "_v.after")


def _newest_version(spark: SparkSession, catalog_dir: str) -> tuple[int, str | None]:
    try:
        last = spark.read.schema(COMMIT).json(f"{catalog_dir}/commits").orderBy(F.desc("number"), F.desc("version")).first()
    except Exception as e:  # no version was ever committed
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return 0, None
        raise
    return (last.number, last.version) if last else (0, None)


def current_catalog(spark: SparkSession, catalog_dir: str) -> dict[str, DataFrame] | None:
    """The seven tables of the newest committed version; None before the first."""
    _, version = _newest_version(spark, catalog_dir)
    if version is None:
        return None
    return {t: spark.read.schema(s).parquet(f"{catalog_dir}/versions/{version}/{t}") for t, s in schemas.TABLES.items()}


def refresh_catalog(tables: dict[str, DataFrame], delivery_lines: DataFrame, catalog_dir: str) -> DataFrame:
    """Merge all deliveries into ``tables``, commit the result as the new catalog and count the changes per table.

    ``tables`` may be the current catalog itself: merging the same deliveries again changes nothing.
    """
    spark = delivery_lines.sparkSession
    number, _ = _newest_version(spark, catalog_dir)
    version = uuid.uuid4().hex
    folder = f"{catalog_dir}/versions/{version}"

    def write(table: str) -> None:
        merged, bad = merge_table(tables[table], delivery_lines, table)
        bad.write.parquet(f"{folder}/quarantine/table_name={table}")
        merged.write.parquet(f"{folder}/{table}")

    with ThreadPoolExecutor(max_workers=4) as pool:  # independent writes
        list(pool.map(write, schemas.TABLES))
    report = refresh_report(spark, folder)
    spark.createDataFrame([(number + 1, version)], COMMIT).coalesce(1).write.mode("append").json(f"{catalog_dir}/commits")
    return report


def refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table of a version folder: rows before and after, inserted, changed, and malformed lines."""
    bad = spark.read.schema("path string, line_no bigint, reason string, table_name string").parquet(f"{folder}/quarantine")
    bad = bad.groupBy("table_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    counts = None
    for table in schemas.TABLES:
        rows = spark.read.schema("change string").parquet(f"{folder}/{table}")
        one = rows.agg(F.count_if(F.col("change") != "inserted").alias("rows_before"), F.count_if(F.col("change") == "inserted").alias(
            "inserted"), F.count_if(F.col("change") == "changed").alias("changed"), F.count(F.lit(1)).alias("rows_after"))
        one = one.select(F.lit(table).alias("table_name"), "*")
        counts = one if counts is None else counts.unionByName(one)
    return counts.join(bad, "table_name", "left").na.fill(0, ["bad_lines"])


def run_refresh_catalog_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return refresh_catalog(c.bind_all(), c.delivery_lines, job_dir(spark, "refresh_catalog"))
