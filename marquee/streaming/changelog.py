"""Running a stateful streaming aggregate into a durable changelog table.

Each micro-batch's changed groups (update output mode) are written by
``foreachBatch`` into ``<out_dir>/changes/batch_id=<id>``.  The state lives in
Spark's state store under the query's checkpoint, which also records which
batches committed: after a stop, the query resumes from its checkpoint, and a
replayed batch rewrites only its own folder with the same rows.  The current
table is, per key, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_to_changelog(updates: DataFrame, out_dir: str, checkpoint_dir: str, *, query_name: str | None = None) -> None:
    """Run a streaming aggregate until all available input is processed (update mode)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/changes/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_table(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the newest row of the changelog (an empty table if nothing was written)."""
    path = f"{out_dir}/changes"
    try:
        changes = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_w"))
    return newest.select(*keys, *[F.col("_w")[c].alias(c) for c in values])
