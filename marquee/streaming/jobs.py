"""The streaming jobs.

Each job reads its feed with ``readStream`` (a folder of Parquet files, or a
glob), keeps exact running state in Spark's state store under a durable
checkpoint, and writes changed groups to a changelog table (see
``marquee.streaming.changelog``).  ``trigger(availableNow)`` processes all
input present and stops; running the job again later resumes from the
checkpoint and only reads new files.  Results never depend on how input was
split into files or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.numbers import is_float_field, is_int_field, strict_float, strict_int
from marquee.operators.tokens import explode_tokens
from marquee.session import job_dir
from marquee.sources.deliveries import clean_line, delivery_date, file_kind
from marquee.streaming.changelog import current_table, run_to_changelog

DELIVERY_LINES_SCHEMA = "path string, line_no bigint, line string, received_at timestamp"


def table_feed(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one catalog table's Parquet files."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def delivery_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of delivered lines."""
    reader = spark.readStream.schema(DELIVERY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def as_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file sources need a folder or a pattern)."""
    return f"{path[:-1]}[{path[-1]}]"


# --- localized names per region ----------------------------------------------

def region_title_count_updates(akas: DataFrame) -> DataFrame:
    """Running row count per (region, title id); one stateful aggregate."""
    return akas.where(F.col("region").isNotNull()).groupBy("region", "titleId").agg(F.count(F.lit(1)).alias("names"))


def region_title_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Names and distinct titles per region from the current (region, title) counts."""
    pairs = current_table(spark, out_dir, ["region", "titleId"], "region string, titleId string, names bigint")
    return pairs.groupBy("region").agg(F.sum("names").cast("bigint").alias("names"), F.count(F.lit(1)).alias("titles"))


def stream_region_title_count(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Names and distinct titles per region, maintained over the localized-name feed.

    ``<out_dir>/regions`` holds the counts as of the last run; an interrupted run leaves the next one to write it anew.
    """
    feed = table_feed(spark, source, "title_akas", max_files_per_trigger)
    run_to_changelog(region_title_count_updates(feed), out_dir, checkpoint_dir)
    region_title_count_result(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir}/regions")
    return spark.read.schema("region string, names bigint, titles bigint").parquet(f"{out_dir}/regions")


# --- rating statistics per genre ---------------------------------------------

def genre_rating_updates(ratings: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Running sums per genre token of the rating stream joined with the static title table."""
    genres = explode_tokens(title_basics.select("tconst", "genres"), "genres", "genre", keep=["tconst"])
    rows = ratings.select("tconst", "averageRating").join(genres, "tconst", "inner")
    return rows.groupBy("genre").agg(
        F.sum(F.col("averageRating").cast("double")).alias("sum_rating"),
        F.count("averageRating").alias("rated"),
        F.count(F.lit(1)).alias("count"),
        F.min("averageRating").alias("min"),
        F.max("averageRating").alias("max"),
    )


def stream_genre_rating_stats(spark: SparkSession, source: str, title_basics: DataFrame, out_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean, count, min and max rating per genre token, updated as rating rows arrive."""
    feed = table_feed(spark, source, "title_ratings", max_files_per_trigger)
    run_to_changelog(genre_rating_updates(feed, title_basics), out_dir, checkpoint_dir)
    cur = current_table(spark, out_dir, ["genre"],
                        "genre string, sum_rating double, rated bigint, count bigint, min float, max float")
    return cur.select("genre", F.when(F.col("rated") > 0, F.col("sum_rating") / F.col("rated")).alias("avg"),
                      "count", "min", "max")


# --- delivered lines per arrival hour ----------------------------------------

def arrivals_hourly_updates(lines: DataFrame) -> DataFrame:
    """Distinct delivered lines counted per (arrival hour, file kind).

    A line is known by its path and line number, and no line comes too late to
    count, so the state keeps every line's key; it belongs on disk.
    """
    dedup = lines.dropDuplicates(["path", "line_no"])
    return dedup.groupBy(F.window("received_at", "1 hour").alias("w"), file_kind(F.col("path")).alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")).select(F.col("w.start").alias("hour_start"), "kind", "lines")


def stream_delivery_arrivals_hourly(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct delivered lines per arrival hour and file kind, late files in their arrival hour."""
    feed = delivery_feed(spark, source, max_files_per_trigger)
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_to_changelog(arrivals_hourly_updates(feed), out_dir, checkpoint_dir)
    finally:
        spark.conf.set(store, before)
    return current_table(spark, out_dir, ["hour_start", "kind"], "hour_start timestamp, kind string, lines bigint")


# --- latest delivered rating per title ---------------------------------------

def latest_rating_updates(lines: DataFrame) -> DataFrame:
    """Per title, the winning well-formed rating line so far: newest date folder, then arrival, path, line."""
    f = F.split(clean_line(F.col("line")), "\t", -1)
    ok = ((file_kind(F.col("path")) == "title.ratings") & (F.col("line_no") > 1) & (F.size(f) == 3)
          & f[0].rlike(r"^tt[0-9]+\z") & is_float_field(f[1]) & is_int_field(f[2]))
    rows = lines.where(ok).select(
        f[0].alias("tconst"), delivery_date(F.col("path")).alias("delivery_date"), "received_at", "path", "line_no",
        strict_float(f[1]).alias("averageRating"), strict_int(f[2]).alias("numVotes"))
    best = rows.groupBy("tconst").agg(F.max(F.struct("delivery_date", "received_at", "path", "line_no",
                                                     "averageRating", "numVotes")).alias("w"))
    return best.select("tconst", "w.averageRating", "w.numVotes", "w.delivery_date")


def stream_latest_ratings(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest delivered rating per title, a late file for an older date never winning."""
    feed = delivery_feed(spark, source, max_files_per_trigger)
    run_to_changelog(latest_rating_updates(feed), out_dir, checkpoint_dir)
    return current_table(spark, out_dir, ["tconst"],
                         "tconst string, averageRating float, numVotes int, delivery_date date")


# --- delivered titles matched with their ratings ------------------------------

def title_match_updates(lines: DataFrame) -> DataFrame:
    """Per title id with delivered details and a delivered rating: when each first arrived.

    One stateful aggregate over both feeds.  Its state has no time limit, so an id waits for its other half as long
    as it takes, and an older line that comes in later still moves a time back.
    """
    first = F.regexp_replace(F.substring_index("line", "\t", 1), r"\r\z", "")
    kind = file_kind(F.col("path"))
    rows = lines.where((F.col("line_no") > 1) & kind.isin("title.basics", "title.ratings") & first.rlike(r"^tt[0-9]+\z")).select(
        first.alias("tconst"), kind.alias("kind"), "received_at")
    times = rows.groupBy("tconst").agg(F.min(F.when(F.col("kind") == "title.basics", F.col("received_at"))).alias("details_at"),
                                       F.min(F.when(F.col("kind") == "title.ratings", F.col("received_at"))).alias("rating_at"))
    return times.where("details_at IS NOT NULL AND rating_at IS NOT NULL")


def stream_match_titles_and_ratings(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """From when each delivered title can be reported: the arrival of its details, of its rating, and the later of both."""
    run_to_changelog(title_match_updates(delivery_feed(spark, source, max_files_per_trigger)), out_dir, checkpoint_dir)
    matched = current_table(spark, out_dir, ["tconst"], "tconst string, details_at timestamp, rating_at timestamp")
    return matched.withColumn("complete_at", F.greatest("details_at", "rating_at"))


# --- jobs over a folder of Parquet tables --------------------------------------

def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def run_stream_region_title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream_region_title_count")
    return stream_region_title_count(spark, as_glob(f"{tables_dir}/title_akas.parquet"), out, ck)


def run_stream_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream_genre_rating_stats")
    basics = spark.read.parquet(f"{tables_dir}/title_basics.parquet")
    return stream_genre_rating_stats(spark, as_glob(f"{tables_dir}/title_ratings.parquet"), basics, out, ck)


def run_stream_delivery_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream_delivery_arrivals_hourly")
    return stream_delivery_arrivals_hourly(spark, as_glob(f"{tables_dir}/delivery_lines.parquet"), out, ck)


def run_stream_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream_latest_ratings")
    return stream_latest_ratings(spark, as_glob(f"{tables_dir}/delivery_lines.parquet"), out, ck)


def run_stream_match_titles_and_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream_match_titles_and_ratings")
    return stream_match_titles_and_ratings(spark, as_glob(f"{tables_dir}/delivery_lines.parquet"), out, ck)


STREAM_REGION_TITLE_COUNT_SQL = """
SELECT region, count(*) AS names, count(DISTINCT titleId) AS titles FROM title_akas WHERE region IS NOT NULL GROUP BY region
"""

STREAM_GENRE_RATING_STATS_SQL = """
SELECT g.genre, avg(r.averageRating) AS avg, count(*) AS count, min(r.averageRating) AS min, max(r.averageRating) AS max
FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst, unnest(string_split(b.genres, ',')) AS g(genre)
WHERE b.genres IS NOT NULL GROUP BY g.genre
"""

STREAM_DELIVERY_ARRIVALS_HOURLY_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, split_part(split_part(path, '/', -1), '-', 1) AS kind,
  count(*) AS lines
FROM (SELECT DISTINCT path, line_no, received_at FROM delivery_lines) GROUP BY 1, 2
"""

STREAM_MATCH_TITLES_AND_RATINGS_SQL = """
WITH l AS (SELECT regexp_replace(split_part(line, chr(9), 1), '\\r$', '') AS tconst, split_part(split_part(path, '/', -1), '-', 1) AS kind,
             received_at FROM delivery_lines WHERE line_no > 1),
m AS (SELECT tconst, min(received_at) FILTER (kind = 'title.basics') AS details_at,
        min(received_at) FILTER (kind = 'title.ratings') AS rating_at
      FROM l WHERE regexp_full_match(tconst, 'tt[0-9]+') GROUP BY tconst)
SELECT *, greatest(details_at, rating_at) AS complete_at FROM m WHERE details_at IS NOT NULL AND rating_at IS NOT NULL
"""
