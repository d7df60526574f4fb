"""A training corpus from raw documents: good texts, once each, free of benchmarks, mixed and sharded.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept.  Every stage's result is written as a table before the next one starts,
so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import drop_contaminated
from marquee.llm.mixing import domain, mix_sources
from marquee.llm.near_dedup import drop_near_duplicates
from marquee.llm.quality import fit_quality, keep_good
from marquee.llm.sharding import hilbert_shards
from marquee.session import materialize_only

# Prose and tables nine to one, all languages and sources alike; the budget is nine tenths of the tokens there are.
WEIGHTS = {("prose",): 9.0, ("tables",): 1.0}
TOKEN_SHARE = 0.9


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, takes for good."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen so that tokens come as near to WEIGHTS as they can without repeating any."""
    # The document travels as one value, so that no column of its own meets those of the mixture.
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source",
                       (F.col("domain") if "domain" in docs.columns else domain()).alias("domain"))
    return mix_sources(rows, ["domain", "lang", "source"], WEIGHTS, TOKEN_SHARE, max_epochs=1).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return hilbert_shards(docs).select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table.  A stage's result is removed once the next one is written."""
    def after(stages: int) -> DataFrame:
        if stages == 0:
            return spark.read.parquet(f"{tables_dir}/documents.parquet")
        stage = STAGES[stages - 1][1]
        return materialize_only(spark, lambda: stage(spark, after(stages - 1), tables_dir))

    return after(len(STAGES))
