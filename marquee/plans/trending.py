"""Titles that gain votes, day by day, from the delivered ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.numbers import is_float_field, strict_int
from marquee.operators.ranking import top_k_per_group
from marquee.sources.deliveries import delivery_date, file_kind, raw_fields


def daily_votes(ratings_lines: DataFrame) -> DataFrame:
    """(tconst, day, votes): the last number of votes delivered for a title on each day folder."""
    fields = F.col("fields")
    rows = ratings_lines.where("line_no > 1").select("path", "line_no", "received_at", raw_fields(F.col("line")).alias("fields")).where(
        (F.size(fields) == 3) & fields[0].rlike(r"^tt[0-9]+\z") & is_float_field(fields[1]))
    rows = rows.select(fields[0].alias("tconst"), delivery_date(F.col("path")).alias("day"), "received_at", "path", "line_no",
                       strict_int(fields[2]).alias("votes")).where("votes IS NOT NULL AND day IS NOT NULL")
    return rows.groupBy("tconst", "day").agg(F.max(F.struct("received_at", "path", "line_no", "votes")).alias("last")).select(
        "tconst", "day", "last.votes")


def trending_titles(delivery_lines: DataFrame, title_ratings: DataFrame, title_basics: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """For each day of deliveries, the ``k`` titles that gained the most votes over the past ``days`` days.

    Only the days on which a title can have gained anything are looked at: those less than ``days`` days
    after one of its updates.  A window over each title's own days finds the votes then and ``days`` days earlier.
    """
    if days < 1 or k < 1:
        raise ValueError("days and k must be positive")
    lines = delivery_lines.where(file_kind(F.col("path")) == "title.ratings")
    last_day = lines.agg(F.max(delivery_date(F.col("path"))).alias("last_day"))
    after = daily_votes(lines).select("tconst", "votes", "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    after = after.select("tconst", F.date_add("day", F.col("later")).alias("day"), F.when(F.col("later") == 0, F.col("votes")).alias("votes"))
    # One row holds the last day.
    seen = after.groupBy("tconst", "day").agg(F.max("votes").alias("votes")).join(F.broadcast(last_day), F.col("day") <= F.col("last_day"))
    by_day = Window.partitionBy("tconst").orderBy(F.unix_date("day"))
    votes = seen.select("tconst", "day", F.last("votes", True).over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("numVotes"),
                        F.last("votes", True).over(by_day.rangeBetween(Window.unboundedPreceding, -days)).alias("earlier"))
    base = title_ratings.select("tconst", F.col("numVotes").alias("base"))
    gained = votes.join(base, "tconst", "left").select(
        "day", "tconst", "numVotes", (F.col("numVotes").cast("bigint") - F.coalesce("earlier", "base", F.lit(0))).alias("gained"))
    top = top_k_per_group(gained.where("gained > 0"), ["day"], [F.desc("gained"), "tconst"], k)
    return top.join(title_basics.select("tconst", "primaryTitle"), "tconst", "left").select(
        "day", "rank", "tconst", "primaryTitle", "numVotes", "gained")


TRENDING_TITLES_SQL = r"""
WITH l AS (SELECT CAST(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS d, received_at, path, line_no,
    string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM delivery_lines WHERE split_part(split_part(path, '/', -1), '-', 1) = 'title.ratings'),
u AS (SELECT *, f[1] AS tconst, TRY_CAST(f[3] AS INT) AS votes FROM l
  WHERE line_no > 1 AND len(f) = 3 AND regexp_full_match(f[1], 'tt[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[3] AS INT) IS NOT NULL AND (f[2] IN ('\N', '') OR regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM l),
v AS (SELECT day, tconst,
    arg_max(votes, (d, received_at, path, line_no)) FILTER (d <= day) AS now,
    arg_max(votes, (d, received_at, path, line_no)) FILTER (d <= day - 7) AS earlier
  FROM days, u GROUP BY day, tconst),
g AS (SELECT day, v.tconst, coalesce(now, numVotes, 0) AS numVotes,
    CAST(coalesce(now, numVotes, 0) AS BIGINT) - coalesce(earlier, numVotes, 0) AS gained
  FROM v LEFT JOIN title_ratings USING (tconst))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY gained DESC, tconst) AS INT) AS rank, tconst, primaryTitle, numVotes, gained
FROM g LEFT JOIN title_basics USING (tconst) WHERE gained > 0 QUALIFY rank <= 20
"""


def run_trending_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return trending_titles(c.delivery_lines, c.title_ratings, c.title_basics)
