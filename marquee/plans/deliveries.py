"""Incoming deliveries: typed parsing, quarantine, file inventory, late files, upserts and ingest."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog
from marquee.session import fresh_dir, job_dir
from marquee.sources.deliveries import (
    delivery_date,
    file_kind,
    parse_lines,
    rejection_reason,
    well_formed_updates,
)


# --- typed parsing ----------------------------------------------------------

def run_parse_title_basics_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_basics")


def run_parse_title_ratings_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_ratings")


def run_parse_title_akas_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_akas")


def run_parse_title_episode_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_episode")


def run_parse_title_principals_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_principals")


def run_parse_title_crew_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "title_crew")


def run_parse_name_basics_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(Catalog(spark, tables_dir).delivery_lines, "name_basics")


# --- quarantine -------------------------------------------------------------

def classify_delivery_lines(delivery_lines: DataFrame) -> DataFrame:
    """Every distinct data line (line_no > 1) with its kind, 'ok' or 'bad' status and reason."""
    lines = delivery_lines.where(F.col("line_no") > 1).dropDuplicates(["path", "line_no"])
    kind = file_kind(F.col("path"))
    reason = rejection_reason(kind, F.col("line"))
    return lines.select("path", "line_no", kind.alias("kind"), "line", "received_at", reason.alias("reason")).select(
        "path", "line_no", "kind", F.when(F.col("reason").isNull(), "ok").otherwise("bad").alias("status"), "reason",
        "line", "received_at")


def quarantine_delivery_lines(delivery_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every classified line once, partitioned by status and kind, and return the classification.

    ``<out_dir>/status=ok/kind=<kind>`` is the staging table of each kind and
    ``<out_dir>/status=bad`` the quarantine with each line's reason; one pass
    over the deliveries writes both.
    """
    spark = delivery_lines.sparkSession
    classify_delivery_lines(delivery_lines).write.mode("overwrite").partitionBy("status", "kind").parquet(out_dir)
    return spark.read.parquet(out_dir).select("path", "line_no", "kind", "status", "reason")


def run_quarantine_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_delivery_lines(Catalog(spark, tables_dir).delivery_lines, fresh_dir(spark, "quarantine"))


# --- inventory and lateness -------------------------------------------------

def delivery_file_inventory(delivery_lines: DataFrame) -> DataFrame:
    """One row per delivered file: kind, date, first/last arrival, data lines, repeats, header check."""
    kind = file_kind(F.col("path"))
    headers = F.create_map(*[x for t in schemas.TABLES for x in (F.lit(schemas.FILE_KINDS[t]), F.lit(schemas.header_line(t)))])
    agg = delivery_lines.groupBy("path").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.countDistinct(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("data_lines"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("line_no").alias("_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == headers[kind])).alias("_h"),
    )
    return agg.select(
        "path", kind.alias("kind"), delivery_date(F.col("path")).alias("delivery_date"),
        "first_received_at", "last_received_at", "data_lines",
        (F.col("_rows") - F.col("_lines")).alias("repeated_rows"),
        F.coalesce(F.col("_h"), F.lit(False)).alias("header_ok"),
    )


def late_delivery_files(delivery_lines: DataFrame) -> DataFrame:
    """Files that arrived 24 hours or more after their date, or after a newer file of the same kind.

    Lateness against newer files is decided per (kind, date): the earliest
    arrival among all later dates of the kind is a suffix minimum over the
    handful of dates, so no file is compared with every other file.
    """
    files = delivery_lines.groupBy("path").agg(F.min("received_at").alias("arrived_at")).select(
        "path", file_kind(F.col("path")).alias("kind"), delivery_date(F.col("path")).alias("delivery_date"), "arrived_at")
    per_date = files.groupBy("kind", "delivery_date").agg(F.min("arrived_at").alias("_first"))
    later = Window.partitionBy("kind").orderBy(F.desc(F.unix_date("delivery_date"))).rangeBetween(Window.unboundedPreceding, -1)
    per_date = per_date.withColumn("_later_first", F.min("_first").over(later))
    out = files.join(per_date.select("kind", "delivery_date", "_later_first"), ["kind", "delivery_date"], "left")
    hours = (F.unix_micros("arrived_at") - F.unix_date("delivery_date").cast("bigint") * 86_400_000_000) / 3.6e9
    overtaken = F.coalesce(F.col("_later_first") < F.col("arrived_at"), F.lit(False))
    out = out.select("path", "kind", "delivery_date", "arrived_at", hours.alias("hours_late"), overtaken.alias("overtaken"))
    return out.where((F.col("hours_late") >= 24) | F.col("overtaken"))


def run_delivery_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_file_inventory(Catalog(spark, tables_dir).delivery_lines)


def run_late_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_delivery_files(Catalog(spark, tables_dir).delivery_lines)


DELIVERY_FILE_INVENTORY_SQL = """
SELECT path, split_part(split_part(path, '/', -1), '-', 1) AS kind,
  CAST(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS delivery_date,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT CASE WHEN line_no > 1 THEN line_no END) AS data_lines,
  count(*) - count(DISTINCT line_no) AS repeated_rows,
  coalesce(bool_or(line_no = 1 AND line = CASE split_part(split_part(path, '/', -1), '-', 1)
""" + "".join(f"    WHEN '{schemas.FILE_KINDS[t]}' THEN '{schemas.header_line(t)}'\n" for t in schemas.TABLES) + """
  END), false) AS header_ok
FROM delivery_lines GROUP BY path
"""


# --- upserts ----------------------------------------------------------------

def upsert_from_deliveries(base: DataFrame, delivery_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Merge well-formed delivered rows into a base table; the newest delivery wins per key.

    The winner per key has the latest date folder, then the latest arrival,
    then the larger path, then the larger line number; it replaces the whole
    base row.  The winner is a ``max(struct)`` aggregate, reduced map-side, so
    a key updated in many files costs no more than one row per task.

    Returns (merged table with ``source``, rejected lines with reason).
    """
    names = schemas.TABLES[table].fieldNames()
    key = names[0]
    good, bad = well_formed_updates(delivery_lines, table)
    order = [F.col("delivery_date").alias("_d"), F.col("received_at").alias("_t"), F.col("path").alias("_p"),
             F.col("line_no").alias("_l")]
    winners = good.groupBy(key).agg(F.max(F.struct(*order, *[c for c in names if c != key])).alias("_w"))
    updates = winners.select(key, *[F.col("_w")[c].alias(f"_u_{c}") for c in names if c != key], F.lit(True).alias("_u"))
    # One full outer join on the key: each side is read once, and a key with an
    # update takes all of the update's values (NULLs included).
    merged = base.select(*names).join(updates, key, "full")
    hit = F.col("_u").isNotNull()
    return merged.select(
        key, *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in names if c != key],
        F.when(hit, "delivery").otherwise("base").alias("source")), bad


def _run_upsert(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Write the merged table and a count of rejected update lines (two independent jobs, run side by side)."""
    c = Catalog(spark, tables_dir)
    merged, bad = upsert_from_deliveries(c.table(table), c.delivery_lines, table)
    out = fresh_dir(spark, f"upsert_{table}")
    rejected = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(rejected.write.parquet, f"{out}/rejected"), pool.submit(merged.write.parquet, f"{out}/table")]
        for job in jobs:
            job.result()
    return spark.read.parquet(f"{out}/table")


def run_upsert_ratings_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_upsert(spark, tables_dir, "title_ratings")


def run_upsert_title_basics_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_upsert(spark, tables_dir, "title_basics")


def run_upsert_name_basics_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_upsert(spark, tables_dir, "name_basics")


# Tables whose rows are named by the title and an ordering rather than by their first column.
ORDERED_KEYS = {"title_akas": ["titleId", "ordering"], "title_principals": ["tconst", "ordering"]}


def change_history(base: DataFrame, delivery_lines: DataFrame, table: str) -> DataFrame:
    """Every delivered version of a catalog row with the fields it changed against the version before it.

    A row is named by its first column, or by (title, ordering) for localized
    names and credits, whose base tables may hold exact repeats (taken once).
    Versions of a key are its well-formed delivered rows in delivery order
    (date folder, arrival, path, line number); the version before the first
    delivered one is the key's base row, if any.  Values compare null-safely.
    ``is_new`` marks a version with no earlier one.  The window per key only
    orders that key's own deliveries.
    """
    names = schemas.TABLES[table].fieldNames()
    keys = ORDERED_KEYS.get(table, names[:1])
    fields = [c for c in names if c not in keys]
    good, _ = well_formed_updates(delivery_lines, table)
    if table in ORDERED_KEYS:
        base = base.select(*names).distinct()
    base = base.join(good.select(*keys).distinct(), keys, "left_semi")  # other rows have no delivered version
    delivered = good.select(*names, "delivery_date", "received_at", "path", "line_no", F.lit(1).alias("_v"))
    base = base.select(*names, *[F.lit(None).cast(t).alias(c) for c, t in
                                 (("delivery_date", "date"), ("received_at", "timestamp"), ("path", "string"),
                                  ("line_no", "bigint"))], F.lit(0).alias("_v"))
    order = [F.col("_v"), F.col("delivery_date"), F.col("received_at"), F.col("path"), F.col("line_no")]
    w = Window.partitionBy(*keys).orderBy(*order)
    versions = delivered.unionByName(base).select(
        "*", F.lag(F.struct(*fields)).over(w).alias("_prev"), F.lag(F.lit(1)).over(w).alias("_has_prev"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev")[c]), F.lit(c)) for c in fields]),
                       lambda x: x.isNotNull())
    first = F.col("_has_prev").isNull()
    return versions.where(F.col("_v") == 1).select(
        *keys, "delivery_date", "received_at", "path", "line_no", first.alias("is_new"),
        F.when(first, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"))


def title_change_history(title_basics: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Every delivered title version with the fields it changed against the version before it."""
    return change_history(title_basics, delivery_lines, "title_basics")


def name_change_history(name_basics: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Every delivered person version with the fields it changed against the version before it."""
    return change_history(name_basics, delivery_lines, "name_basics")


def credit_change_history(title_principals: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Every delivered credit version (per title and ordering) with the fields it changed."""
    return change_history(title_principals, delivery_lines, "title_principals")


def run_credit_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return credit_change_history(c.title_principals, c.delivery_lines)


def run_title_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return title_change_history(c.title_basics, c.delivery_lines)


def run_name_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return name_change_history(c.name_basics, c.delivery_lines)


# --- exactly-once ingest ----------------------------------------------------

STAGED = "path string, line_no bigint, kind string, delivery_date date, received_at timestamp, line string"


def _committed(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of all committed slices, from the progress log."""
    try:
        return [r.attempt for r in spark.read.json(f"{state_dir}/commits").select("attempt").collect()]
    except Exception as e:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return []
        raise


def ingest_deliveries(delivery_lines: DataFrame, state_dir: str, *, slice_hours: int = 24,
                      max_slices: int | None = None) -> int:
    """Load delivered data lines into staging in arrival order, exactly once across restarts.

    Lines are grouped into slices of ``slice_hours`` of arrival time.  A slice is
    open while it holds more lines than are staged, so lines that turn up later for
    a slice already committed are loaded too.  A run takes the oldest open slices
    (at most ``max_slices``), writes their missing lines in one pass to a new
    attempt folder partitioned by slice, then appends one commit record per
    slice naming that folder.  A run that stops before its commit leaves an
    attempt nobody reads and the next run redoes those slices, so any sequence
    of runs, stopped anywhere, stages each line once.  Returns the number of
    slices committed by this run.
    """
    spark = delivery_lines.sparkSession
    part = F.floor(F.unix_micros("received_at") / (slice_hours * 3_600_000_000)).cast("bigint").alias("slice")
    lines = delivery_lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    staged = staged_lines(spark, state_dir)
    there = lines.select(part, "path", "line_no").distinct().groupBy("slice").agg(F.count(F.lit(1)).alias("n"))
    have = staged.groupBy(part).agg(F.count(F.lit(1)).alias("staged"))
    # The slice ids of this run: one number per slice of arrival time, read on the driver.
    ids = there.join(have, "slice", "left").where("n > coalesce(staged, 0)").select("slice").orderBy("slice")
    head = [r[0] for r in (ids if max_slices is None else ids.limit(max_slices)).collect()]
    if not head:
        return 0
    attempt = f"{state_dir}/staging/attempt={uuid.uuid4().hex}"
    batch = lines.select("*", part).where(F.col("slice").isin(head)).dropDuplicates(["path", "line_no"]).join(
        staged.select("path", "line_no"), ["path", "line_no"], "left_anti")
    batch.select("path", "line_no", file_kind(F.col("path")).alias("kind"), delivery_date(F.col("path")).alias("delivery_date"),
                 "received_at", "line", "slice").write.partitionBy("slice").parquet(attempt)
    new = [r[0] for r in spark.read.schema(f"{STAGED}, slice bigint").parquet(attempt).select("slice").distinct().collect()]
    if new:
        commits = spark.createDataFrame([(k, f"{attempt}/slice={k}") for k in new], "slice bigint, attempt string")
        commits.coalesce(1).write.mode("append").json(f"{state_dir}/commits")
    return len(new)


def staged_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The staging table: every committed slice's lines."""
    done = _committed(spark, state_dir)
    return spark.read.schema(STAGED).parquet(*done) if done else spark.createDataFrame([], STAGED)


def run_ingest_deliveries_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = job_dir(spark, "ingest")
    ingest_deliveries(Catalog(spark, tables_dir).delivery_lines, state)
    return staged_lines(spark, state)


INGEST_DELIVERIES_EXACTLY_ONCE_SQL = """
SELECT DISTINCT path, line_no, split_part(split_part(path, '/', -1), '-', 1) AS kind,
  CAST(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS delivery_date, received_at, line
FROM delivery_lines WHERE line_no > 1 AND line <> ''
"""
