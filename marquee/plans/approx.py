"""Approximate statistics with stated error bounds, for when exact distinct counts or
quantiles would need every value of a group in one place.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are fixed-size per group and merge map-side,
so a hot group costs the same as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.tokens import explode_tokens


def approx_distinct_regions_per_title(title_akas: DataFrame) -> DataFrame:
    """Distinct non-null regions per title id.

    Counted exactly: a title has few regions, and a sketch for each title would
    take far more room than the regions themselves.
    """
    return title_akas.where(F.col("region").isNotNull()).groupBy("titleId").agg(
        F.count_distinct("region").alias("regions_est"))


def approx_vote_quantiles_by_genre(title_basics: DataFrame, title_ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre token: exact row count, approximate median and 90th percentile of votes.

    ``percentile_approx`` returns values present in the data with rank error
    at most n/accuracy (1/10000 of n by default, well inside 1% of n): the
    ranks the returned value occupies overlap q*n +- 0.01*n.
    """
    rows = explode_tokens(
        title_basics.select("tconst", "genres").join(
            title_ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes"), "tconst", "inner"),
        "genres", "genre", keep=["numVotes"])
    q = F.percentile_approx("numVotes", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    agg = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_regions(title_akas: DataFrame, share: float = 0.01) -> DataFrame:
    """Regions holding at least ``share`` of all region-tagged names, with their counts.

    Counting per region is a plain aggregate whose partial step collapses
    every task's rows to one row per region, so the counts here are exact
    (well within the allowed error) and cost no more than a sketch.
    """
    rows = title_akas.where(F.col("region").isNotNull())
    counts = rows.groupBy("region").agg(F.count(F.lit(1)).alias("rows_est"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows_est") >= F.lit(share) * total)


def approx_distinct_people_per_category(title_principals: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per credit category: exact credit rows and estimated distinct people (HLL++)."""
    return title_principals.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("nconst", rsd).alias("people_est"))


def run_approx_distinct_regions_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_regions_per_title(Catalog(spark, tables_dir).title_akas)


def run_approx_vote_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return approx_vote_quantiles_by_genre(c.title_basics, c.title_ratings)


def run_approx_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_regions(Catalog(spark, tables_dir).title_akas)


def run_approx_distinct_people_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_people_per_category(Catalog(spark, tables_dir).title_principals)
