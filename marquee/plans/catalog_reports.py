"""The twelve catalog reports, their two drill-downs and their building blocks.

Semantics that surprise readers are kept on purpose and stated per function:
several "counts" count rows rather than distinct things, and ties at a limit
are broken by id so every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.aggregates import count_by, leaderboard, rating_summary
from marquee.operators.ranking import dense_rank_desc, first_per_group, top_k
from marquee.operators.tokens import explode_tokens


def _rated_genre_rows(title_basics: DataFrame, title_ratings: DataFrame, cols: list[str], rating_cols: list[str], only=None) -> DataFrame:
    """One row per (genre token, title with a ratings row).

    The join runs before the explode so that each title meets the ratings table
    once, not once per genre.
    """
    titles = title_basics.select("tconst", "genres", *[c for c in cols if c not in ("tconst", "genres")])
    if only is not None:
        titles = titles.where(F.col("genres").contains(only))
    joined = titles.join(title_ratings.select("tconst", *rating_cols), "tconst", "inner")
    return explode_tokens(joined, "genres", "genre", only=only)


# --- Q1 ---------------------------------------------------------------------

def adult_titles_in_region(title_basics: DataFrame, title_akas: DataFrame, region: str = "UA", n: int = 20) -> DataFrame:
    """Adult titles with a localized name in ``region``, one row per title, first n by id.

    Any non-zero isAdult is adult (NULL is not).  ``title`` is the smallest
    localized name in that region.  The region filter and the per-title minimum
    run before the join, so the join sees one row per title.
    """
    names = (
        title_akas.where(F.col("region") == F.lit(region))
        .groupBy(F.col("titleId").alias("tconst"))
        .agg(F.min("title").alias("title"))
    )
    adult = title_basics.where(F.col("isAdult") != 0).select("tconst", "primaryTitle")
    return top_k(names.join(adult, "tconst", "inner"), ["tconst"], n).select("tconst", "title", "primaryTitle")


ADULT_TITLES_IN_REGION_SQL = """
SELECT b.tconst, min(a.title) AS title, min(b.primaryTitle) AS primaryTitle
FROM title_akas a JOIN title_basics b ON a.titleId = b.tconst
WHERE a.region = 'UA' AND b.isAdult <> 0
GROUP BY b.tconst ORDER BY b.tconst LIMIT 20
"""


# --- Q2, Q2a ------------------------------------------------------------------

def runtime_rank_by_type(title_basics: DataFrame) -> DataFrame:
    """Titles with a name and a runtime, dense-ranked by runtime (longest first) within type.

    A NULL type is a group of its own.
    """
    rows = title_basics.where(F.col("primaryTitle").isNotNull() & F.col("runtimeMinutes").isNotNull()).select(
        "tconst", "titleType", "primaryTitle", "runtimeMinutes"
    )
    return dense_rank_desc(rows, "titleType", "runtimeMinutes", "runtimeRank")


def runtime_rank_one_type(title_basics: DataFrame, title_type: str = "movie") -> DataFrame:
    """The runtime ranking of one title type (exact, case-sensitive match)."""
    return runtime_rank_by_type(title_basics.where(F.col("titleType") == F.lit(title_type)))


RUNTIME_RANK_BY_TYPE_SQL = """
SELECT tconst, titleType, primaryTitle, runtimeMinutes,
  CAST(dense_rank() OVER (PARTITION BY titleType ORDER BY runtimeMinutes DESC) AS INTEGER) AS runtimeRank
FROM title_basics WHERE primaryTitle IS NOT NULL AND runtimeMinutes IS NOT NULL
"""

RUNTIME_RANK_ONE_TYPE_SQL = f"SELECT * FROM ({RUNTIME_RANK_BY_TYPE_SQL}) WHERE titleType = 'movie'"


# --- Q3, Q3a ------------------------------------------------------------------

def votes_rank_by_genre(title_basics: DataFrame, title_ratings: DataFrame, genre: str | None = None) -> DataFrame:
    """Rated titles dense-ranked by votes (most first, NULL last) within each genre token.

    A title appears once per token it carries; a repeated token repeats the row.
    With ``genre`` set, only that exact token is ranked (the drill-down).
    """
    rows = _rated_genre_rows(title_basics, title_ratings, ["tconst", "primaryTitle"], ["numVotes"], only=genre)
    rows = rows.select(F.col("genre").alias("genre_separated"), "tconst", "primaryTitle", "numVotes")
    return dense_rank_desc(rows, "genre_separated", "numVotes", "votesRank")


def votes_rank_one_genre(title_basics: DataFrame, title_ratings: DataFrame, genre: str = "History") -> DataFrame:
    """The votes ranking restricted to one exact genre token."""
    return votes_rank_by_genre(title_basics, title_ratings, genre=genre)


_GENRE_ROWS_SQL = """
SELECT b.tconst, b.primaryTitle, b.startYear, r.averageRating, r.numVotes, g.genre
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst,
     unnest(string_split(b.genres, ',')) AS g(genre)
WHERE b.genres IS NOT NULL
"""

VOTES_RANK_BY_GENRE_SQL = f"""
SELECT genre AS genre_separated, tconst, primaryTitle, numVotes,
  CAST(dense_rank() OVER (PARTITION BY genre ORDER BY numVotes DESC NULLS LAST) AS INTEGER) AS votesRank
FROM ({_GENRE_ROWS_SQL})
"""

VOTES_RANK_ONE_GENRE_SQL = f"SELECT * FROM ({VOTES_RANK_BY_GENRE_SQL}) WHERE genre_separated = 'History'"


# --- Q4, Q5, Q6 -------------------------------------------------------------

def titles_by_region_count(title_akas: DataFrame, title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Titles with the most region-tagged localized names (rows, not distinct regions), top n.

    Orphan title ids drop out in the join before the limit, so they take no slot.
    """
    return leaderboard(
        title_akas.where(F.col("region").isNotNull()).select("titleId"),
        "titleId", title_basics, "tconst", ["primaryTitle"], "numRegions", n, out_key="tconst",
    )


TITLES_BY_REGION_COUNT_SQL = """
SELECT tconst, numRegions, primaryTitle
FROM (SELECT titleId AS tconst, count(*) AS numRegions FROM title_akas
      WHERE region IS NOT NULL GROUP BY titleId) c
JOIN title_basics USING (tconst) ORDER BY numRegions DESC, tconst LIMIT 20
"""


def series_by_episode_count(title_episode: DataFrame, title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Parents with the most numbered episodes: the top n is taken before titles are matched.

    A top parent missing from title_basics therefore shortens the result.
    """
    return leaderboard(
        title_episode.where(F.col("episodeNumber").isNotNull()).select("parentTconst"),
        "parentTconst", title_basics, "tconst", ["primaryTitle"], "numEpisodes", n,
        limit_first=True, out_key="tconst",
    )


SERIES_BY_EPISODE_COUNT_SQL = """
SELECT b.tconst, numEpisodes, primaryTitle
FROM (SELECT parentTconst, count(*) AS numEpisodes FROM title_episode WHERE episodeNumber IS NOT NULL
      GROUP BY parentTconst ORDER BY numEpisodes DESC, parentTconst LIMIT 20) c
JOIN title_basics b ON c.parentTconst = b.tconst ORDER BY numEpisodes DESC, b.tconst
"""


def titles_by_composer_count(title_principals: DataFrame, title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Titles with the most 'composer' credit rows (case-sensitive; rows, not people), top n."""
    return leaderboard(
        title_principals.where(F.col("category") == "composer").select("tconst"),
        "tconst", title_basics, "tconst", ["primaryTitle"], "numComposers", n,
    )


TITLES_BY_COMPOSER_COUNT_SQL = """
SELECT tconst, numComposers, primaryTitle
FROM (SELECT tconst, count(*) AS numComposers FROM title_principals
      WHERE category = 'composer' GROUP BY tconst) c
JOIN title_basics USING (tconst) ORDER BY numComposers DESC, tconst LIMIT 20
"""


# --- Q7, Q8, Q9 -------------------------------------------------------------

def titles_per_year(title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Title counts for the n latest start years (not the busiest); future years included."""
    counts = count_by(title_basics.where(F.col("startYear").isNotNull()), "startYear", "titlesPerYear")
    return top_k(counts, [F.col("startYear").desc()], n)


TITLES_PER_YEAR_SQL = """
SELECT startYear, count(*) AS titlesPerYear FROM title_basics
WHERE startYear IS NOT NULL GROUP BY startYear ORDER BY startYear DESC LIMIT 20
"""


def top_rated_in_genre(title_basics: DataFrame, title_ratings: DataFrame, genre: str = "Action", n: int = 10) -> DataFrame:
    """Best-rated titles carrying the exact genre token, NULL ratings last, top n.

    A token repeated in one title's list gives two rows; 'Musical' is not 'Music'.
    """
    rows = _rated_genre_rows(title_basics, title_ratings, ["tconst", "primaryTitle"], ["averageRating"], only=genre)
    return top_k(rows, [F.col("averageRating").desc_nulls_last(), F.col("tconst")], n).select(
        "primaryTitle", "averageRating", "genre"
    )


TOP_RATED_IN_GENRE_SQL = f"""
SELECT primaryTitle, averageRating, genre FROM ({_GENRE_ROWS_SQL})
WHERE genre = 'Action' ORDER BY averageRating DESC NULLS LAST, tconst LIMIT 10
"""


def newest_in_genre(title_basics: DataFrame, genre: str = "Action", n: int = 20) -> DataFrame:
    """Newest titles whose genre text contains ``genre`` as a substring ('Music' finds 'Musical')."""
    rows = title_basics.where(F.col("genres").contains(genre) & F.col("startYear").isNotNull())
    return top_k(rows, [F.col("startYear").desc(), F.col("tconst")], n).select("primaryTitle", "startYear")


NEWEST_IN_GENRE_SQL = """
SELECT primaryTitle, startYear FROM title_basics
WHERE contains(genres, 'Action') AND startYear IS NOT NULL ORDER BY startYear DESC, tconst LIMIT 20
"""


# --- Q10 --------------------------------------------------------------------

def genre_rating_stats(title_basics: DataFrame, title_ratings: DataFrame, n: int = 20) -> DataFrame:
    """Per genre token: plain mean, row count (NULL ratings included), min and max rating; first n genres."""
    rows = _rated_genre_rows(title_basics, title_ratings, ["tconst"], ["averageRating"])
    return top_k(rating_summary(rows, "genre", "averageRating"), ["genre"], n)


GENRE_RATING_STATS_SQL = f"""
SELECT genre, avg(averageRating) AS avg, count(*) AS count,
  min(averageRating) AS min, max(averageRating) AS max
FROM ({_GENRE_ROWS_SQL}) GROUP BY genre ORDER BY genre LIMIT 20
"""


# --- Q11, Q12 ---------------------------------------------------------------

def region_title_count(title_akas: DataFrame, region: str = "UA") -> DataFrame:
    """Localized-name rows in one region (rows, not titles); an unknown region gives no row."""
    return count_by(title_akas.where(F.col("region") == F.lit(region)).select("region"), "region", "count")


REGION_TITLE_COUNT_SQL = """
SELECT region, count(*) AS count FROM title_akas WHERE region = 'UA' GROUP BY region
"""


def top_directors(title_crew: DataFrame, name_basics: DataFrame, n: int = 20) -> DataFrame:
    """People with the most director tokens, by name, top n.

    Each id keeps its own row (namesakes stay apart; unknown ids show a NULL
    name).  The top n ids are picked before names are looked up: the lookup is
    a left join on a unique key, so it cannot change which ids win.
    """
    tokens = explode_tokens(title_crew.select("directors"), "directors", "nconst", keep=[])
    board = leaderboard(tokens, "nconst", name_basics, "nconst", ["primaryName"], "titlesDirected", n,
                        how="left", limit_first=True)
    return board.select("primaryName", "titlesDirected")


TOP_DIRECTORS_SQL = """
SELECT primaryName, titlesDirected
FROM (SELECT d.nconst, count(*) AS titlesDirected
      FROM title_crew c, unnest(string_split(c.directors, ',')) AS d(nconst)
      WHERE c.directors IS NOT NULL GROUP BY d.nconst) x
LEFT JOIN name_basics USING (nconst) ORDER BY titlesDirected DESC, nconst LIMIT 20
"""


# --- building blocks --------------------------------------------------------

def title_genre_tokens(title_basics: DataFrame) -> DataFrame:
    """Bridge table: one row per genre token of each title, with its 1-based position."""
    return explode_tokens(title_basics.select("tconst", "genres"), "genres", "genre", keep=["tconst"], position="position")


TITLE_GENRE_TOKENS_SQL = """
SELECT tconst, CAST(generate_subscripts(string_split(genres, ','), 1) AS INTEGER) AS position,
       unnest(string_split(genres, ',')) AS genre
FROM title_basics WHERE genres IS NOT NULL
"""


def title_director_tokens(title_crew: DataFrame) -> DataFrame:
    """Bridge table: one row per director token of each crew list, with its 1-based position."""
    return explode_tokens(title_crew.select("tconst", "directors"), "directors", "nconst", keep=["tconst"], position="position")


TITLE_DIRECTOR_TOKENS_SQL = """
SELECT tconst, CAST(generate_subscripts(string_split(directors, ','), 1) AS INTEGER) AS position,
       unnest(string_split(directors, ',')) AS nconst
FROM title_crew WHERE directors IS NOT NULL
"""


def adult_flag_titles(title_basics: DataFrame) -> DataFrame:
    """Each title with its integer adult flag read as a boolean (0 false, other true, NULL NULL)."""
    return title_basics.select("tconst", F.col("isAdult").cast("boolean").alias("isAdult"))


ADULT_FLAG_TITLES_SQL = "SELECT tconst, CAST(isAdult AS BOOLEAN) AS isAdult FROM title_basics"


def one_aka_per_title(title_akas: DataFrame) -> DataFrame:
    """One localized-name row per title id: the one with the smallest ordering."""
    rows = title_akas.select("titleId", "ordering", "title", "region", "language", "isOriginalTitle")
    return first_per_group(rows, ["titleId"], [F.col("ordering")]).select(
        "titleId", "ordering", "title", "region", "language", "isOriginalTitle"
    )


ONE_AKA_PER_TITLE_SQL = """
SELECT titleId, ordering, title, region, language, isOriginalTitle FROM (
  SELECT *, row_number() OVER (PARTITION BY titleId ORDER BY ordering) AS rn FROM title_akas)
WHERE rn = 1
"""


def earliest_title_per_genre(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per genre token, its first rated title by start year (NULL years first), then id."""
    rows = _rated_genre_rows(title_basics, title_ratings, ["tconst", "primaryTitle", "startYear"], [])
    order = [F.col("startYear").isNotNull(), F.col("startYear"), F.col("tconst")]
    return first_per_group(rows.select("genre", "tconst", "primaryTitle", "startYear"), ["genre"], order).select(
        "genre", "tconst", "primaryTitle", "startYear"
    )


EARLIEST_TITLE_PER_GENRE_SQL = f"""
SELECT genre, tconst, primaryTitle, startYear FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY startYear NULLS FIRST, tconst) AS rn
  FROM ({_GENRE_ROWS_SQL})) WHERE rn = 1
"""


def genre_stats_on_each_title(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Every rated (genre token, title) row with its genre's mean, count, min and max rating.

    The per-genre statistics are a grouped aggregate (partial on the map side)
    joined back by genre, rather than a window that would sort all rows of a
    popular genre in one task.
    """
    rows = _rated_genre_rows(title_basics, title_ratings, ["tconst"], ["averageRating"])
    stats = rating_summary(rows, "genre", "averageRating", ("genreAvg", "genreCount", "genreMin", "genreMax"))
    return rows.join(stats, "genre", "inner").select(
        "genre", "tconst", "averageRating", "genreAvg", "genreCount", "genreMin", "genreMax"
    )


GENRE_STATS_ON_EACH_TITLE_SQL = f"""
SELECT genre, tconst, averageRating,
  avg(averageRating) OVER w AS genreAvg, count(*) OVER w AS genreCount,
  min(averageRating) OVER w AS genreMin, max(averageRating) OVER w AS genreMax
FROM ({_GENRE_ROWS_SQL}) WINDOW w AS (PARTITION BY genre)
"""


def preview_rows(df: DataFrame, key: list[str], n: int = 20) -> DataFrame:
    """The first n rows in key order, all columns unchanged (what a console preview shows)."""
    return top_k(df, key, n)


PREVIEW_ROWS_SQL = "SELECT * FROM title_basics ORDER BY tconst LIMIT 20"


# --- jobs: bind tables from a folder of Parquet files ------------------------

def run_adult_titles_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return adult_titles_in_region(c.title_basics, c.title_akas)


def run_runtime_rank_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime_rank_by_type(Catalog(spark, tables_dir).title_basics)


def run_runtime_rank_one_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime_rank_one_type(Catalog(spark, tables_dir).title_basics)


def run_votes_rank_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return votes_rank_by_genre(c.title_basics, c.title_ratings)


def run_votes_rank_one_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return votes_rank_one_genre(c.title_basics, c.title_ratings)


def run_titles_by_region_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return titles_by_region_count(c.title_akas, c.title_basics)


def run_series_by_episode_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return series_by_episode_count(c.title_episode, c.title_basics)


def run_titles_by_composer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return titles_by_composer_count(c.title_principals, c.title_basics)


def run_titles_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_per_year(Catalog(spark, tables_dir).title_basics)


def run_top_rated_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return top_rated_in_genre(c.title_basics, c.title_ratings)


def run_newest_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_in_genre(Catalog(spark, tables_dir).title_basics)


def run_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return genre_rating_stats(c.title_basics, c.title_ratings)


def run_region_title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_title_count(Catalog(spark, tables_dir).title_akas)


def run_top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return top_directors(c.title_crew, c.name_basics)


def run_title_genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_genre_tokens(Catalog(spark, tables_dir).title_basics)


def run_title_director_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_director_tokens(Catalog(spark, tables_dir).title_crew)


def run_adult_flag_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adult_flag_titles(Catalog(spark, tables_dir).title_basics)


def run_one_aka_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_aka_per_title(Catalog(spark, tables_dir).title_akas)


def run_earliest_title_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return earliest_title_per_genre(c.title_basics, c.title_ratings)


def run_genre_stats_on_each_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return genre_stats_on_each_title(c.title_basics, c.title_ratings)


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_rows(Catalog(spark, tables_dir).title_basics, ["tconst"])
