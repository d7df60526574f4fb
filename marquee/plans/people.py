"""People: directing profiles, credit summaries, careers, professions and known-for titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.ranking import top_k_per_group
from marquee.operators.tokens import explode_tokens


def director_credits(title_crew: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) pairs from the director lists (untrimmed tokens)."""
    return explode_tokens(title_crew.select("tconst", "directors"), "directors", "nconst", keep=["tconst"]).distinct()


_DIRECTOR_CREDITS_SQL = """
SELECT DISTINCT tconst, d.nconst FROM title_crew, unnest(string_split(directors, ',')) AS d(nconst)
WHERE directors IS NOT NULL
"""


def director_rating_profile(title_crew: DataFrame, title_ratings: DataFrame, name_basics: DataFrame,
                            min_titles: int = 1) -> DataFrame:
    """Per director: titles directed, rated titles, their mean rating and total votes."""
    rated = title_ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating", "numVotes")
    rows = director_credits(title_crew).join(rated, "tconst", "left")
    agg = rows.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("averageRating").alias("rated"),
        F.avg("averageRating").alias("mean_rating"),
        F.coalesce(F.sum(F.col("numVotes").cast("bigint")), F.lit(0).cast("bigint")).alias("votes"),
    ).where(F.col("titles") >= min_titles)
    return agg.join(name_basics.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "titles", "rated", "mean_rating", "votes")


DIRECTOR_RATING_PROFILE_SQL = f"""
SELECT d.nconst, n.primaryName, count(*) AS titles, count(r.averageRating) AS rated,
  avg(r.averageRating) AS mean_rating, CAST(coalesce(sum(r.numVotes), 0) AS BIGINT) AS votes
FROM ({_DIRECTOR_CREDITS_SQL}) d
LEFT JOIN (SELECT * FROM title_ratings WHERE averageRating IS NOT NULL) r ON d.tconst = r.tconst
LEFT JOIN name_basics n ON d.nconst = n.nconst
GROUP BY d.nconst, n.primaryName
"""


def director_top_titles(title_crew: DataFrame, title_ratings: DataFrame, title_basics: DataFrame, k: int = 3) -> DataFrame:
    """Each director's k most-voted titles (ties by id)."""
    voted = title_ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes")
    rows = director_credits(title_crew).join(voted, "tconst", "inner")
    best = top_k_per_group(rows, ["nconst"], [F.col("numVotes").desc(), F.col("tconst")], k)
    return best.join(title_basics.select("tconst", "primaryTitle"), "tconst", "left").select(
        "nconst", "rank", "tconst", "primaryTitle", "numVotes")


DIRECTOR_TOP_TITLES_SQL = f"""
SELECT nconst, rank, tconst, primaryTitle, numVotes FROM (
  SELECT d.nconst, d.tconst, r.numVotes,
    CAST(row_number() OVER (PARTITION BY d.nconst ORDER BY r.numVotes DESC, d.tconst) AS INTEGER) AS rank
  FROM ({_DIRECTOR_CREDITS_SQL}) d JOIN title_ratings r ON d.tconst = r.tconst
  WHERE r.numVotes IS NOT NULL) x
LEFT JOIN title_basics b USING (tconst) WHERE rank <= 3
"""

def director_genre_profile(title_crew: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per director and genre token: directed titles carrying it, their share of the director's titles, and its rank.

    Titles are those of the director found in title_basics; each title counts
    a token once.  ``genre_rank`` 1 is the director's most frequent genre
    (ties by genre).  Counts are grouped aggregates; the ranking window only
    orders one director's handful of genres.
    """
    credits = director_credits(title_crew).join(title_basics.select("tconst", "genres"), "tconst", "inner")
    totals = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = explode_tokens(credits, "genres", "genre", keep=["nconst", "tconst"], distinct=True).groupBy(
        "nconst", "genre").agg(F.count(F.lit(1)).alias("titles"))
    rank = F.row_number().over(Window.partitionBy("nconst").orderBy(F.col("titles").desc(), F.col("genre")))
    return per_genre.join(totals, "nconst").select(
        "nconst", "genre", "titles", (F.col("titles") / F.col("_total")).alias("share"),
        rank.cast("int").alias("genre_rank"))


DIRECTOR_GENRE_PROFILE_SQL = f"""
WITH c AS (SELECT d.tconst, d.nconst, b.genres FROM ({_DIRECTOR_CREDITS_SQL}) d JOIN title_basics b ON d.tconst = b.tconst),
t AS (SELECT nconst, count(*) AS total FROM c GROUP BY nconst),
g AS (SELECT nconst, genre, count(*) AS titles FROM (
        SELECT DISTINCT nconst, tconst, x.genre FROM c, unnest(string_split(genres, ',')) AS x(genre) WHERE genres IS NOT NULL)
      GROUP BY nconst, genre)
SELECT g.nconst, g.genre, g.titles, g.titles / t.total AS share,
  CAST(row_number() OVER (PARTITION BY g.nconst ORDER BY g.titles DESC, g.genre) AS INTEGER) AS genre_rank
FROM g JOIN t ON g.nconst = t.nconst
"""


# Credit categories grouped into the summary's columns.
ACTING = ("actor", "actress", "self")
NAMED_CATEGORIES = {"directing": "director", "writing": "writer", "producing": "producer", "composing": "composer"}


def person_credit_summary(title_principals: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per person, distinct credited titles overall and per main credit category.

    First one row per (person, title) with category flags, then one row per
    person: both steps are plain aggregates, so a person with a huge number of
    credits is reduced map-side before any shuffle.
    """
    cat = F.col("category")
    known = list(ACTING) + list(NAMED_CATEGORIES.values())
    flags = {"acting": cat.isin(*ACTING)}
    flags.update({k: cat == v for k, v in NAMED_CATEGORIES.items()})
    flags["other"] = ~cat.isin(*known)
    per_title = title_principals.groupBy("nconst", "tconst").agg(
        *[F.max(expr.cast("int")).alias(k) for k, expr in flags.items()])
    per_person = per_title.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"), *[F.sum(k).cast("bigint").alias(k) for k in flags])
    return per_person.join(name_basics.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "titles", *flags.keys())


PERSON_CREDIT_SUMMARY_SQL = """
SELECT p.nconst, n.primaryName, count(DISTINCT p.tconst) AS titles,
  count(DISTINCT p.tconst) FILTER (WHERE category IN ('actor', 'actress', 'self')) AS acting,
  count(DISTINCT p.tconst) FILTER (WHERE category = 'director') AS directing,
  count(DISTINCT p.tconst) FILTER (WHERE category = 'writer') AS writing,
  count(DISTINCT p.tconst) FILTER (WHERE category = 'producer') AS producing,
  count(DISTINCT p.tconst) FILTER (WHERE category = 'composer') AS composing,
  count(DISTINCT p.tconst) FILTER (WHERE category NOT IN ('actor', 'actress', 'self', 'director', 'writer', 'producer', 'composer')) AS other
FROM title_principals p LEFT JOIN name_basics n ON p.nconst = n.nconst
GROUP BY p.nconst, n.primaryName
"""


def person_career_span(title_principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per credited person: first and last start year of their titles, the span and title count."""
    credits = title_principals.select("nconst", "tconst").distinct()
    dated = credits.join(title_basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst", "inner")
    agg = dated.groupBy("nconst").agg(
        F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"), F.count(F.lit(1)).alias("titles"))
    out = agg.join(name_basics.select("nconst", "primaryName", "birthYear"), "nconst", "left")
    return out.select("nconst", "primaryName", "birthYear", "first_year", "last_year",
                      (F.col("last_year") - F.col("first_year")).alias("span_years"), "titles")


PERSON_CAREER_SPAN_SQL = """
SELECT c.nconst, n.primaryName, n.birthYear, min(b.startYear) AS first_year, max(b.startYear) AS last_year,
  max(b.startYear) - min(b.startYear) AS span_years, count(DISTINCT c.tconst) AS titles
FROM (SELECT DISTINCT nconst, tconst FROM title_principals) c
JOIN title_basics b ON c.tconst = b.tconst
LEFT JOIN name_basics n ON c.nconst = n.nconst
WHERE b.startYear IS NOT NULL GROUP BY c.nconst, n.primaryName, n.birthYear
"""


def known_for_titles_bridge(name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """One row per known-for title token of each person, with the title's name if it exists."""
    tokens = explode_tokens(name_basics.select("nconst", "knownForTitles"), "knownForTitles", "tconst",
                            keep=["nconst"], position="position")
    return tokens.join(title_basics.select("tconst", "primaryTitle"), "tconst", "left").select(
        "nconst", "position", "tconst", "primaryTitle")


KNOWN_FOR_TITLES_BRIDGE_SQL = """
SELECT k.nconst, k.position, k.tconst, b.primaryTitle FROM (
  SELECT nconst, CAST(generate_subscripts(string_split(knownForTitles, ','), 1) AS INTEGER) AS position,
         unnest(string_split(knownForTitles, ',')) AS tconst
  FROM name_basics WHERE knownForTitles IS NOT NULL) k
LEFT JOIN title_basics b ON k.tconst = b.tconst
"""


def profession_counts(name_basics: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Per listed profession: people listing it, and how many hold a credit in that exact category."""
    listed = explode_tokens(name_basics.select("nconst", "primaryProfession"), "primaryProfession", "profession",
                            keep=["nconst"]).distinct()
    credited = title_principals.select("nconst", F.col("category").alias("profession")).distinct().withColumn("_c", F.lit(1))
    rows = listed.join(credited, ["nconst", "profession"], "left")
    return rows.groupBy("profession").agg(F.count(F.lit(1)).alias("people"), F.count("_c").alias("credited"))


PROFESSION_COUNTS_SQL = """
SELECT l.profession, count(*) AS people, count(c.nconst) AS credited
FROM (SELECT DISTINCT nconst, p.profession FROM name_basics, unnest(string_split(primaryProfession, ',')) AS p(profession)
      WHERE primaryProfession IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT nconst, category FROM title_principals) c
  ON l.nconst = c.nconst AND l.profession = c.category
GROUP BY l.profession
"""


def knownfor_without_credit(name_basics: DataFrame, title_principals: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Known-for titles on which the person has no principal credit and is neither director nor writer."""
    known = explode_tokens(name_basics.select("nconst", "knownForTitles"), "knownForTitles", "tconst",
                           keep=["nconst"]).distinct()
    principal = title_principals.select("nconst", "tconst")
    crew = title_crew.select("tconst", F.concat_ws(",", "directors", "writers").alias("people"))
    crew_people = explode_tokens(crew.where(F.col("people") != ""), "people", "nconst", keep=["tconst"])
    return (known.join(principal, ["nconst", "tconst"], "left_anti")
            .join(crew_people, ["nconst", "tconst"], "left_anti")
            .select("nconst", "tconst"))


KNOWNFOR_WITHOUT_CREDIT_SQL = """
SELECT DISTINCT k.nconst, k.tconst
FROM name_basics n, unnest(string_split(n.knownForTitles, ',')) AS k0(tconst),
     (SELECT n.nconst, k0.tconst) k
WHERE n.knownForTitles IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM title_principals p WHERE p.nconst = k.nconst AND p.tconst = k.tconst)
  AND NOT EXISTS (SELECT 1 FROM title_crew c WHERE c.tconst = k.tconst AND
        (list_contains(string_split(c.directors, ','), k.nconst) OR list_contains(string_split(c.writers, ','), k.nconst)))
"""


def run_director_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return director_rating_profile(c.title_crew, c.title_ratings, c.name_basics)


def run_director_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return director_genre_profile(c.title_crew, c.title_basics)


def run_director_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return director_top_titles(c.title_crew, c.title_ratings, c.title_basics)


def run_person_credit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return person_credit_summary(c.title_principals, c.name_basics)


def run_person_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return person_career_span(c.title_principals, c.title_basics, c.name_basics)


def run_known_for_titles_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return known_for_titles_bridge(c.name_basics, c.title_basics)


def run_profession_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return profession_counts(c.name_basics, c.title_principals)


def run_knownfor_without_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return knownfor_without_credit(c.name_basics, c.title_principals, c.title_crew)
