"""Where jobs keep durable state: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)  # tables to be removed by materialize_only


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Iterative jobs cut lineage with checkpoints and tables written under this
    folder and stateful jobs keep their progress there, so they survive lost
    executors.  It is ``spark.checkpoint.dir`` when set; otherwise a folder
    inside the session's warehouse, on a single machine only.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for a job's durable outputs and state."""
    return "/".join([checkpoint_root(spark), "marquee", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the checkpoint root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def job_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps its state and output.

    ``<folder>/<name>`` if the setting ``spark.marquee.jobs.dir`` names a folder: a
    rerun then resumes the job or replaces its output.  Otherwise a new folder per run.
    """
    root = spark.conf.get("spark.marquee.jobs.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else fresh_dir(spark, name)


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost executors,
    and computes ``df`` once (a checkpoint computes it twice unless cached).
    """
    path = fresh_dir(df.sparkSession, "tables", *parts)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str, *parts: str) -> DataFrame:
    """``materialize`` as a table in buckets of ``key``, one per shuffle partition.

    Joins and sums by ``key`` then read its rows where they are, so jobs that join a large table in every step do not shuffle it again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "tables", *parts)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"buckets_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name only: the files are those of an external table
    return table


def materialize_only(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """``materialize`` what ``make`` returns, then remove the tables that it materialized on the way.

    Nothing else may read those tables afterwards.  Tables written by threads that ``make`` starts stay.
    """
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        result = make()
        _passing.reset(outer)
        outer = None
        return materialize(result)
    finally:
        if outer is not None:
            _passing.reset(outer)
        for path in passing:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
