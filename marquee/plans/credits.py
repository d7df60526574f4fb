"""What credits say about characters and about the earlier work of a title's people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.text import string_list
from marquee.operators.tokens import explode_tokens
from marquee.session import materialize


def character_portrayals(title_principals: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per character name: its titles, the people who have played it, and who did so on most titles (ties by id).

    Names come from the JSON lists of the credits, exactly as written there; text that is
    no JSON list of strings gives none.  A name shared by many credits, such as "Self", is
    reduced in every task before it is shuffled: to its distinct (title, person), then to one row per person.
    """
    lists = title_principals.where("characters IS NOT NULL").select("tconst", "nconst", string_list("characters").alias("names"))
    portrayals = materialize(lists.select(F.explode("names").alias("character"), "tconst", "nconst").distinct(), "portrayals")
    titles = portrayals.select("character", "tconst").distinct().groupBy("character").agg(F.count(F.lit(1)).alias("titles"))
    people = portrayals.groupBy("character", "nconst").agg(F.count(F.lit(1)).alias("n")).groupBy("character").agg(
        F.count(F.lit(1)).alias("people"), F.min(F.struct((-F.col("n")).alias("n"), "nconst")).alias("main"))
    names = name_basics.select(F.col("nconst").alias("main_nconst"), F.col("primaryName").alias("main_name"))
    out = titles.join(people, "character").select("character", "titles", "people", F.col("main.nconst").alias("main_nconst"),
                                                  (-F.col("main.n")).alias("main_titles"))
    return out.join(names, "main_nconst", "left").select("character", "titles", "people", "main_nconst", "main_name", "main_titles")


def title_track_record(title_basics: DataFrame, title_ratings: DataFrame, title_principals: DataFrame,
                       title_crew: DataFrame) -> DataFrame:
    """How the earlier titles of each title's cast and directors were rated, from what was known before its year.

    A person's record before a year is the mean rating of their titles of earlier years.  Ratings are
    added up per person and year first, and a running sum over the years a person worked in
    gives the record before each of them: no title is compared with another, and nobody's credits are sorted in one task.
    """
    years = title_basics.where("startYear IS NOT NULL").select("tconst", "startYear")
    rated = years.join(title_ratings.select("tconst", F.col("averageRating").cast("double").alias("rating")), "tconst", "left")
    cast = title_principals.select("tconst", "nconst", F.lit("cast").alias("part"))
    directors = explode_tokens(title_crew, "directors", "nconst", keep=["tconst"]).withColumn("part", F.lit("directors"))
    credits = materialize(cast.unionByName(directors).distinct().join(rated, "tconst"), "track_record")
    before = Window.partitionBy("part", "nconst").orderBy("startYear").rowsBetween(Window.unboundedPreceding, -1)
    records = credits.groupBy("part", "nconst", "startYear").agg(F.sum("rating").alias("s"), F.count("rating").alias("n")).select(
        "part", "nconst", "startYear", (F.sum("s").over(before) / F.nullif(F.sum("n").over(before), F.lit(0))).alias("record"))
    records = materialize(records.where("record IS NOT NULL"), "track_record")
    known = credits.join(records, ["part", "nconst", "startYear"]).groupBy("tconst").agg(*[
        f(F.when(F.col("part") == part, F.col("record"))).alias(f"{name}_{what}")
        for part, name in (("cast", "cast"), ("directors", "director")) for what, f in (("known", F.count), ("record", F.avg))])
    return years.join(known, "tconst", "left").select(
        "tconst", "startYear", F.coalesce("cast_known", F.lit(0)).alias("cast_known"), "cast_record",
        F.coalesce("director_known", F.lit(0)).alias("directors_known"), "director_record")


TITLE_TRACK_RECORD_SQL = """
WITH c AS (
  SELECT DISTINCT tconst, nconst, 'cast' AS part FROM title_principals
  UNION SELECT DISTINCT tconst, unnest(string_split(directors, ',')), 'directors' FROM title_crew),
d AS (SELECT c.*, b.startYear, r.averageRating AS rating FROM c JOIN title_basics b USING (tconst)
      LEFT JOIN title_ratings r USING (tconst) WHERE b.startYear IS NOT NULL),
y AS (SELECT DISTINCT part, nconst, startYear FROM d),
r AS (SELECT y.part, y.nconst, y.startYear, avg(d.rating) AS record FROM y JOIN d
      ON d.part = y.part AND d.nconst = y.nconst AND d.startYear < y.startYear AND d.rating IS NOT NULL GROUP BY ALL),
k AS (SELECT d.tconst, count(*) FILTER (part = 'cast') AS cast_known, avg(record) FILTER (part = 'cast') AS cast_record,
        count(*) FILTER (part = 'directors') AS directors_known, avg(record) FILTER (part = 'directors') AS director_record
      FROM d JOIN r USING (part, nconst, startYear) GROUP BY d.tconst)
SELECT tconst, startYear, coalesce(cast_known, 0) AS cast_known, cast_record, coalesce(directors_known, 0) AS directors_known, director_record
FROM title_basics LEFT JOIN k USING (tconst) WHERE startYear IS NOT NULL
"""


def run_character_portrayals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return character_portrayals(c.title_principals, c.name_basics)


def run_title_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return title_track_record(c.title_basics, c.title_ratings, c.title_principals, c.title_crew)
