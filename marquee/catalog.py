"""Binding of table names to DataFrames.

A Catalog reads each table lazily from ``<tables_dir>/<name>.parquet``.  Nothing
is scanned until an action runs, and Catalyst prunes every scan down to the
columns and row groups the query needs, so binding all tables up front is free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


class Catalog:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES or name == "delivery_lines":
            return self.table(name)
        raise AttributeError(name)

    def bind_all(self) -> dict[str, DataFrame]:
        """Bind every catalog table; a missing table fails here, before any report runs."""
        return {name: self.table(name) for name in schemas.TABLES}
