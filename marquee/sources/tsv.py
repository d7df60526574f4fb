"""Typed scans of the catalog's tab-separated files (title.basics.tsv, ...).

Columns bind by position to the fixed schema; the header line is skipped and
``\\N`` is NULL.  Malformed numbers become NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def scan_tsv(spark: SparkSession, path: str, table: str, *, keep_quotes: bool = False) -> DataFrame:
    """Read tab-separated files of one catalog table.

    keep_quotes: read double quotes as ordinary characters, so a field that
    opens a quote without closing it no longer swallows the rest of its line.
    """
    reader = spark.read.schema(schemas.TABLES[table]).option("sep", "\t").option("header", True).option(
        "nullValue", "\\N").option("mode", "PERMISSIVE")
    if keep_quotes:
        reader = reader.option("quote", "")
    return reader.csv(path)


def tsv_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven tables from ``<folder>/<kind>.tsv`` files (e.g. title.basics.tsv)."""
    return {t: scan_tsv(spark, f"{folder.rstrip('/')}/{schemas.FILE_KINDS[t]}.tsv", t) for t in schemas.TABLES}
