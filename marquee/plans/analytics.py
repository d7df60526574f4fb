"""Catalog analytics: genre, rating, runtime, series and region statistics.

All of these are grouped aggregates or per-group top-k over joins of the
catalog tables.  Aggregations run before joins wherever the result allows, so
joins see one row per key, and no window sorts a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.lists import distinct_tokens, split_list
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.operators.tokens import explode_tokens
from marquee.session import fresh_dir


def _genre_rows(title_basics: DataFrame, title_ratings: DataFrame, title_cols, rating_cols, *, distinct=False) -> DataFrame:
    titles = title_basics.select("tconst", "genres", *[c for c in title_cols if c not in ("tconst", "genres")])
    joined = titles.join(title_ratings.select("tconst", *rating_cols), "tconst", "inner")
    return explode_tokens(joined, "genres", "genre", distinct=distinct)


_GENRE_ROWS_SQL = """
SELECT b.tconst, b.primaryTitle, b.titleType, b.startYear, r.averageRating, r.numVotes, g.genre
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst,
     unnest(string_split(b.genres, ',')) AS g(genre)
WHERE b.genres IS NOT NULL
"""


# --- series -----------------------------------------------------------------

def series_episode_summary(title_episode: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per parent: episodes, distinct seasons, season range, unnumbered episodes, with title fields."""
    stats = title_episode.groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("seasonNumber").alias("seasons"),
        F.min("seasonNumber").alias("first_season"),
        F.max("seasonNumber").alias("last_season"),
        F.count_if(F.col("episodeNumber").isNull()).alias("unnumbered"),
    )
    labels = title_basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle", "titleType")
    return stats.join(labels, "parentTconst", "left").select(
        "parentTconst", "primaryTitle", "titleType", "episodes", "seasons", "first_season", "last_season", "unnumbered"
    )


SERIES_EPISODE_SUMMARY_SQL = """
SELECT e.parentTconst, b.primaryTitle, b.titleType, count(*) AS episodes,
  count(DISTINCT e.seasonNumber) AS seasons, min(e.seasonNumber) AS first_season,
  max(e.seasonNumber) AS last_season, count(*) FILTER (WHERE e.episodeNumber IS NULL) AS unnumbered
FROM title_episode e LEFT JOIN title_basics b ON e.parentTconst = b.tconst
GROUP BY e.parentTconst, b.primaryTitle, b.titleType
"""


def series_rating_from_episodes(title_episode: DataFrame, title_ratings: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Each series' own rating next to the plain mean rating of its rated episodes."""
    rated = title_ratings.where(F.col("averageRating").isNotNull())
    eps = title_episode.select("tconst", "parentTconst").join(rated, "tconst", "inner")
    stats = eps.groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("rated_episodes"),
        F.avg("averageRating").alias("episode_mean"),
        F.sum("numVotes").alias("episode_votes"),
    )
    own = title_ratings.select(F.col("tconst").alias("parentTconst"), F.col("averageRating").alias("series_rating"))
    names = title_basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle")
    out = stats.join(own, "parentTconst", "left").join(names, "parentTconst", "left")
    return out.select(
        "parentTconst", "primaryTitle", "rated_episodes", "episode_mean",
        F.col("episode_votes").cast("bigint").alias("episode_votes"), "series_rating",
        (F.col("series_rating") - F.col("episode_mean")).alias("gap"),
    )


SERIES_RATING_FROM_EPISODES_SQL = """
WITH s AS (
  SELECT e.parentTconst, count(*) AS rated_episodes, avg(r.averageRating) AS episode_mean,
         CAST(sum(r.numVotes) AS BIGINT) AS episode_votes
  FROM title_episode e JOIN title_ratings r ON e.tconst = r.tconst
  WHERE r.averageRating IS NOT NULL GROUP BY e.parentTconst)
SELECT s.parentTconst, b.primaryTitle, s.rated_episodes, s.episode_mean, s.episode_votes,
       p.averageRating AS series_rating, p.averageRating - s.episode_mean AS gap
FROM s LEFT JOIN title_ratings p ON s.parentTconst = p.tconst
LEFT JOIN title_basics b ON s.parentTconst = b.tconst
"""


def season_rating_trend(title_episode: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per series season: rated episodes, their mean rating, and the change from the previous rated season.

    Episodes are reduced to one row per (series, season) first, so the lag
    window per series only orders that series' seasons, however many
    episodes a long-running show has.
    """
    rated = title_ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating")
    eps = title_episode.where(F.col("seasonNumber").isNotNull()).select("tconst", "parentTconst", "seasonNumber")
    seasons = eps.join(rated, "tconst", "inner").groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("rated_episodes"), F.avg("averageRating").alias("mean_rating"))
    prev = F.lag("mean_rating").over(Window.partitionBy("parentTconst").orderBy("seasonNumber"))
    return seasons.select("parentTconst", "seasonNumber", "rated_episodes", "mean_rating",
                          prev.alias("previous_mean")).withColumn("change", F.col("mean_rating") - F.col("previous_mean"))


SEASON_RATING_TREND_SQL = """
SELECT *, mean_rating - previous_mean AS change FROM (
  SELECT parentTconst, seasonNumber, rated_episodes, mean_rating,
    lag(mean_rating) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS previous_mean
  FROM (SELECT e.parentTconst, e.seasonNumber, count(*) AS rated_episodes, avg(r.averageRating) AS mean_rating
        FROM title_episode e JOIN title_ratings r ON e.tconst = r.tconst
        WHERE e.seasonNumber IS NOT NULL AND r.averageRating IS NOT NULL
        GROUP BY e.parentTconst, e.seasonNumber))
"""


# --- ratings ----------------------------------------------------------------

def weighted_rating_top_titles(title_ratings: DataFrame, title_basics: DataFrame, m: int = 1000, n: int = 250,
                               title_type: str = "movie") -> DataFrame:
    """Top n titles of one type by a vote-damped rating that pulls thinly voted titles to the mean.

    weighted = v/(v+m)*R + m/(v+m)*C, with C the plain mean rating over every
    rated title with votes (all types), computed as a scalar subquery.
    """
    known = title_ratings.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    c = known.agg(F.avg("averageRating")).scalar()
    v, r = F.col("numVotes").cast("double"), F.col("averageRating")
    eligible = (
        known.where(v >= m)
        .join(title_basics.where(F.col("titleType") == F.lit(title_type)).select("tconst", "primaryTitle"), "tconst", "inner")
        .withColumn("weighted", v / (v + F.lit(m)) * r + F.lit(m) / (v + F.lit(m)) * c)
    )
    order = [F.col("weighted").desc(), F.col("numVotes").desc(), F.col("tconst")]
    best = top_k(eligible, order, n)
    # The ranking window spans at most n rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "tconst", "primaryTitle", "averageRating", "numVotes", "weighted",
    )


WEIGHTED_RATING_TOP_TITLES_SQL = """
WITH c AS (SELECT avg(averageRating) AS c FROM title_ratings WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL),
e AS (
  SELECT r.tconst, b.primaryTitle, r.averageRating, r.numVotes,
    r.numVotes / (r.numVotes + 1000.0) * r.averageRating + 1000.0 / (r.numVotes + 1000.0) * c.c AS weighted
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst, c
  WHERE r.averageRating IS NOT NULL AND r.numVotes >= 1000 AND b.titleType = 'movie')
SELECT CAST(row_number() OVER (ORDER BY weighted DESC, numVotes DESC, tconst) AS INTEGER) AS rank,
  tconst, primaryTitle, averageRating, numVotes, weighted
FROM e ORDER BY weighted DESC, numVotes DESC, tconst LIMIT 250
"""


def vote_weighted_genre_rating(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per genre token: titles with votes, total votes and the vote-weighted mean rating."""
    rows = _genre_rows(title_basics, title_ratings, ["tconst"], ["averageRating", "numVotes"]).where(
        F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)
    )
    agg = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum(F.col("numVotes").cast("bigint")).alias("votes"),
        F.sum(F.col("averageRating").cast("double") * F.col("numVotes")).alias("_wsum"),
    )
    return agg.select("genre", "titles", "votes", (F.col("_wsum") / F.col("votes")).alias("weighted_avg"))


VOTE_WEIGHTED_GENRE_RATING_SQL = f"""
SELECT genre, count(*) AS titles, CAST(sum(numVotes) AS BIGINT) AS votes,
  sum(CAST(averageRating AS DOUBLE) * numVotes) / sum(numVotes) AS weighted_avg
FROM ({_GENRE_ROWS_SQL}) WHERE averageRating IS NOT NULL AND numVotes > 0 GROUP BY genre
"""


def rating_histogram_by_genre(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per genre token, rated titles in whole-point rating buckets (10.0 in bucket 10)."""
    rows = _genre_rows(title_basics, title_ratings, ["tconst"], ["averageRating"]).where(F.col("averageRating").isNotNull())
    return rows.groupBy("genre", F.floor("averageRating").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles")
    )


RATING_HISTOGRAM_BY_GENRE_SQL = f"""
SELECT genre, CAST(floor(averageRating) AS INTEGER) AS bucket, count(*) AS titles
FROM ({_GENRE_ROWS_SQL}) WHERE averageRating IS NOT NULL GROUP BY 1, 2
"""


def rating_vote_correlation_by_genre(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per genre token, Pearson correlation of rating with ln(votes); NULL when undefined."""
    rows = _genre_rows(title_basics, title_ratings, ["tconst"], ["averageRating", "numVotes"]).where(
        F.col("averageRating").isNotNull() & (F.col("numVotes") >= 1)
    )
    x, y = F.col("averageRating").cast("double"), F.log(F.col("numVotes"))
    agg = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("_c"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("genre", "n", F.when(ok, F.col("_c")).alias("corr"))


RATING_VOTE_CORRELATION_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(CAST(averageRating AS DOUBLE)) > 0 AND var_pop(ln(numVotes)) > 0
       THEN corr(CAST(averageRating AS DOUBLE), ln(numVotes)) END AS corr
FROM ({_GENRE_ROWS_SQL}) WHERE averageRating IS NOT NULL AND numVotes >= 1 GROUP BY genre
"""


def top_rated_per_genre_min_votes(title_basics: DataFrame, title_ratings: DataFrame, k: int = 10,
                                  min_votes: int = 100) -> DataFrame:
    """For every genre token, its k best-rated titles among those with at least ``min_votes`` votes."""
    rated = title_ratings.where(F.col("averageRating").isNotNull() & (F.col("numVotes") >= min_votes))
    rows = _genre_rows(title_basics, rated, ["tconst", "primaryTitle"], ["averageRating", "numVotes"], distinct=True)
    best = top_k_per_group(rows, ["genre"], [F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst")], k)
    return best.select("genre", "rank", "tconst", "primaryTitle", "averageRating", "numVotes")


TOP_RATED_PER_GENRE_MIN_VOTES_SQL = """
SELECT genre, rank, tconst, primaryTitle, averageRating, numVotes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC, numVotes DESC, tconst) AS INTEGER) AS rank
  FROM (SELECT DISTINCT b.tconst, b.primaryTitle, r.averageRating, r.numVotes, g.genre
        FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst,
             unnest(string_split(b.genres, ',')) AS g(genre)
        WHERE b.genres IS NOT NULL AND r.averageRating IS NOT NULL AND r.numVotes >= 100))
WHERE rank <= 10
"""


def rating_percentile_by_type(title_ratings: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Each rated title's percentile rank of rating within its title type.

    percentile = (titles of the type rated strictly lower) / (titles of the
    type - 1), 0 for a type with one title; ties share the lower value, as
    ``percent_rank`` does.  Episodes are most of the catalog, so instead of a
    window over all rows of a type, titles are counted per (type, rating), the
    running count runs over those few distinct ratings, and the result is
    joined back (a NULL type is a group of its own).
    """
    rows = title_ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating").join(
        title_basics.select("tconst", "titleType"), "tconst", "inner")
    levels = rows.groupBy(F.col("titleType").alias("_t"), F.col("averageRating").alias("_r")).agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_t")
    below = F.sum("_c").over(w.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select("_t", "_r", F.coalesce(below, F.lit(0)).alias("_below"), F.sum("_c").over(w).alias("_n"))
    pct = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    cond = F.col("titleType").eqNullSafe(F.col("_t")) & (F.col("averageRating") == F.col("_r"))
    return rows.join(levels, cond, "inner").select("tconst", "titleType", "averageRating", pct.alias("percentile"))


RATING_PERCENTILE_BY_TYPE_SQL = """
SELECT r.tconst, b.titleType, r.averageRating,
  percent_rank() OVER (PARTITION BY b.titleType ORDER BY r.averageRating) AS percentile
FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst WHERE r.averageRating IS NOT NULL
"""


# --- genres, types, years ---------------------------------------------------

def titles_per_decade_and_genre(title_basics: DataFrame) -> DataFrame:
    """Title counts per (decade, genre token), split into movies, series and episodes."""
    rows = explode_tokens(
        title_basics.where(F.col("startYear").isNotNull()).select("titleType", "startYear", "genres"),
        "genres", "genre",
    )
    t = F.col("titleType")
    return rows.groupBy((F.col("startYear") - F.col("startYear") % 10).alias("decade"), "genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(t == "movie").alias("movies"),
        F.count_if(t.isin("tvSeries", "tvMiniSeries")).alias("series"),
        F.count_if(t == "tvEpisode").alias("episodes"),
    )


TITLES_PER_DECADE_AND_GENRE_SQL = """
SELECT CAST(startYear - startYear % 10 AS INTEGER) AS decade, g.genre, count(*) AS titles,
  count(*) FILTER (WHERE titleType = 'movie') AS movies,
  count(*) FILTER (WHERE titleType IN ('tvSeries', 'tvMiniSeries')) AS series,
  count(*) FILTER (WHERE titleType = 'tvEpisode') AS episodes
FROM title_basics, unnest(string_split(genres, ',')) AS g(genre)
WHERE startYear IS NOT NULL AND genres IS NOT NULL GROUP BY 1, 2
"""


def type_year_rollup(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Title counts by (type, start year) with per-type subtotals and a grand total (ROLLUP).

    ``rated`` counts titles with a ratings row; ``level`` separates a detail
    group whose values are NULL from a subtotal.
    """
    has_rating = title_ratings.select("tconst").distinct().withColumn("_r", F.lit(1))
    rows = title_basics.select("tconst", "titleType", "startYear").join(has_rating, "tconst", "left")
    agg = rows.rollup("titleType", "startYear").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("_r").alias("rated"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "type").otherwise("total")
    return agg.select(level.alias("level"), "titleType", "startYear", "titles", "rated")


TYPE_YEAR_ROLLUP_SQL = """
SELECT CASE grouping(titleType, startYear) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'total' END AS level,
  titleType, startYear, count(*) AS titles, count(r.tconst) AS rated
FROM title_basics b LEFT JOIN (SELECT DISTINCT tconst FROM title_ratings) r USING (tconst)
GROUP BY ROLLUP (titleType, startYear)
"""


def genre_pair_cooccurrence(title_basics: DataFrame) -> DataFrame:
    """How often two genre tokens share a title, with lift against independence.

    Pairs are built inside each title's own (short) token list with array
    functions, so no join or shuffle is needed to form them.
    """
    titles = title_basics.where(F.col("genres").isNotNull()).select(F.array_sort(distinct_tokens("genres")).alias("g"))
    pairs = F.flatten(F.transform("g", lambda x, i: F.transform(
        F.slice("g", i + 2, F.greatest(F.size("g"), F.lit(1))), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    pair_counts = (
        titles.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    token_counts = titles.select(F.explode("g").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("cnt"))
    n_titles = titles.agg(F.count(F.lit(1))).scalar()
    ca = token_counts.select(F.col("genre").alias("genre_a"), F.col("cnt").alias("ca"))
    cb = token_counts.select(F.col("genre").alias("genre_b"), F.col("cnt").alias("cb"))
    out = pair_counts.join(ca, "genre_a").join(cb, "genre_b")
    return out.select(
        "genre_a", "genre_b", "titles",
        (F.col("titles").cast("double") * n_titles / (F.col("ca").cast("double") * F.col("cb"))).alias("lift"),
    )


GENRE_PAIR_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT tconst, g.genre FROM title_basics, unnest(string_split(genres, ',')) AS g(genre)
           WHERE genres IS NOT NULL),
n AS (SELECT count(*) AS n FROM title_basics WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS cnt FROM t GROUP BY genre),
p AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
      FROM t a JOIN t b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY 1, 2)
SELECT p.genre_a, p.genre_b, p.titles, CAST(p.titles AS DOUBLE) * n.n / (CAST(ca.cnt AS DOUBLE) * cb.cnt) AS lift
FROM p JOIN c ca ON p.genre_a = ca.genre JOIN c cb ON p.genre_b = cb.genre, n
"""


def runtime_median_by_type(title_basics: DataFrame) -> DataFrame:
    """Exact runtime quartiles (linear interpolation), min and max per title type.

    Spark's exact ``percentile`` keeps a map of distinct value -> count per
    group, which merges map-side; runtimes have few distinct values.
    """
    rows = title_basics.where(F.col("runtimeMinutes").isNotNull())
    agg = rows.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("runtimeMinutes").alias("min"),
        F.percentile("runtimeMinutes", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("runtimeMinutes").alias("max"),
    )
    return agg.select("titleType", "titles", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"), "max")


RUNTIME_MEDIAN_BY_TYPE_SQL = """
SELECT titleType, count(*) AS titles, min(runtimeMinutes) AS min,
  quantile_cont(runtimeMinutes, 0.25) AS p25, quantile_cont(runtimeMinutes, 0.5) AS median,
  quantile_cont(runtimeMinutes, 0.75) AS p75, max(runtimeMinutes) AS max
FROM title_basics WHERE runtimeMinutes IS NOT NULL GROUP BY titleType
"""


# --- regions ----------------------------------------------------------------

def region_language_matrix(title_akas: DataFrame) -> DataFrame:
    """Localized-name rows and distinct titles per (region, language), NULLs as their own groups."""
    return title_akas.groupBy("region", "language").agg(
        F.count(F.lit(1)).alias("names"), F.countDistinct("titleId").alias("titles")
    )


REGION_LANGUAGE_MATRIX_SQL = """
SELECT region, language, count(*) AS names, count(DISTINCT titleId) AS titles
FROM title_akas GROUP BY region, language
"""


def adult_share_by_region(title_akas: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per region: distinct titles named there, how many are adult, and the share."""
    pairs = title_akas.where(F.col("region").isNotNull()).select("region", F.col("titleId").alias("tconst")).distinct()
    rows = pairs.join(title_basics.select("tconst", "isAdult"), "tconst", "inner")
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("isAdult") != 0).alias("adult")
    )
    return agg.select("region", "titles", "adult", (F.col("adult") / F.col("titles")).alias("share"))


ADULT_SHARE_BY_REGION_SQL = """
SELECT region, count(*) AS titles, count(*) FILTER (WHERE isAdult <> 0) AS adult,
  (count(*) FILTER (WHERE isAdult <> 0)) / count(*) AS share
FROM (SELECT DISTINCT region, titleId FROM title_akas WHERE region IS NOT NULL) a
JOIN title_basics b ON a.titleId = b.tconst GROUP BY region
"""


def title_region_reach_distinct(title_akas: DataFrame, title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Titles reaching the most distinct regions (each region once), top n."""
    stats = title_akas.where(F.col("region").isNotNull()).groupBy(F.col("titleId").alias("tconst")).agg(
        F.countDistinct("region").alias("regions"), F.count(F.lit(1)).alias("names")
    )
    rows = stats.join(title_basics.select("tconst", "primaryTitle"), "tconst", "inner")
    return top_k(rows, [F.col("regions").desc(), F.col("tconst")], n).select("tconst", "regions", "names", "primaryTitle")


TITLE_REGION_REACH_DISTINCT_SQL = """
SELECT tconst, regions, names, primaryTitle FROM (
  SELECT titleId AS tconst, count(DISTINCT region) AS regions, count(*) AS names
  FROM title_akas WHERE region IS NOT NULL GROUP BY titleId) s
JOIN title_basics USING (tconst) ORDER BY regions DESC, tconst LIMIT 20
"""


def distinct_composers_per_title(title_principals: DataFrame, title_basics: DataFrame, n: int = 20) -> DataFrame:
    """Titles with the most distinct composers (people, not credit rows), top n."""
    stats = title_principals.where(F.col("category") == "composer").groupBy("tconst").agg(
        F.countDistinct("nconst").alias("composers"), F.count(F.lit(1)).alias("credit_rows")
    )
    rows = stats.join(title_basics.select("tconst", "primaryTitle"), "tconst", "inner")
    return top_k(rows, [F.col("composers").desc(), F.col("tconst")], n).select(
        "tconst", "composers", "credit_rows", "primaryTitle")


DISTINCT_COMPOSERS_PER_TITLE_SQL = """
SELECT tconst, composers, credit_rows, primaryTitle FROM (
  SELECT tconst, count(DISTINCT nconst) AS composers, count(*) AS credit_rows
  FROM title_principals WHERE category = 'composer' GROUP BY tconst) s
JOIN title_basics USING (tconst) ORDER BY composers DESC, tconst LIMIT 20
"""


# --- the wide title table ---------------------------------------------------

def title_detail_wide(title_basics: DataFrame, title_ratings: DataFrame, title_episode: DataFrame,
                      title_crew: DataFrame, name_basics: DataFrame) -> DataFrame:
    """One denormalized row per title: basics, rating, series link, genre list, directors and their names.

    Director names are looked up per token (a join on the person key), then
    gathered back per title in list order; each title's group is only as big
    as its own director list.
    """
    tokens = explode_tokens(title_crew.select("tconst", "directors"), "directors", "nconst", keep=["tconst"], position="pos")
    named = tokens.join(name_basics.select("nconst", "primaryName"), "nconst", "left")
    per_title = named.groupBy("tconst").agg(F.array_sort(F.collect_list(F.struct("pos", "nconst", "primaryName"))).alias("_d"))
    per_title = per_title.select(
        "tconst",
        F.transform("_d", lambda s: s["nconst"]).alias("directors"),
        F.transform("_d", lambda s: s["primaryName"]).alias("director_names"),
    )
    empty = F.array().cast("array<string>")
    out = (
        title_basics.select("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres")
        .join(title_ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
        .join(title_episode.select("tconst", "parentTconst", "seasonNumber", "episodeNumber"), "tconst", "left")
        .join(per_title, "tconst", "left")
    )
    return out.select(
        "tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes",
        F.coalesce(split_list("genres"), empty).alias("genres_list"),
        "averageRating", "numVotes", "parentTconst", "seasonNumber", "episodeNumber",
        F.coalesce("directors", empty).alias("directors"),
        F.coalesce("director_names", empty).alias("director_names"),
    )


TITLE_DETAIL_WIDE_SQL = """
WITH d AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst,
         generate_subscripts(string_split(directors, ','), 1) AS pos
  FROM title_crew WHERE directors IS NOT NULL),
dn AS (
  SELECT d.tconst, list(d.nconst ORDER BY d.pos) AS directors, list(n.primaryName ORDER BY d.pos) AS director_names
  FROM d LEFT JOIN name_basics n ON d.nconst = n.nconst GROUP BY d.tconst)
SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, b.runtimeMinutes,
  coalesce(string_split(b.genres, ','), []::VARCHAR[]) AS genres_list, r.averageRating, r.numVotes,
  e.parentTconst, e.seasonNumber, e.episodeNumber,
  coalesce(dn.directors, []::VARCHAR[]) AS directors, coalesce(dn.director_names, []::VARCHAR[]) AS director_names
FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
LEFT JOIN title_episode e ON b.tconst = e.tconst LEFT JOIN dn ON b.tconst = dn.tconst
"""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- jobs -------------------------------------------------------------------

def run_series_episode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return series_episode_summary(c.title_episode, c.title_basics)


def run_series_rating_from_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return series_rating_from_episodes(c.title_episode, c.title_ratings, c.title_basics)


def run_season_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return season_rating_trend(c.title_episode, c.title_ratings)


def run_weighted_rating_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return weighted_rating_top_titles(c.title_ratings, c.title_basics)


def run_rating_percentile_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return rating_percentile_by_type(c.title_ratings, c.title_basics)


def run_vote_weighted_genre_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return vote_weighted_genre_rating(c.title_basics, c.title_ratings)


def run_rating_histogram_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return rating_histogram_by_genre(c.title_basics, c.title_ratings)


def run_rating_vote_correlation_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return rating_vote_correlation_by_genre(c.title_basics, c.title_ratings)


def run_top_rated_per_genre_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return top_rated_per_genre_min_votes(c.title_basics, c.title_ratings)


def run_titles_per_decade_and_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_per_decade_and_genre(Catalog(spark, tables_dir).title_basics)


def run_type_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return type_year_rollup(c.title_basics, c.title_ratings)


def run_genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_cooccurrence(Catalog(spark, tables_dir).title_basics)


def run_runtime_median_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime_median_by_type(Catalog(spark, tables_dir).title_basics)


def run_region_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_language_matrix(Catalog(spark, tables_dir).title_akas)


def run_adult_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return adult_share_by_region(c.title_akas, c.title_basics)


def run_title_region_reach_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return title_region_reach_distinct(c.title_akas, c.title_basics)


def run_distinct_composers_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return distinct_composers_per_title(c.title_principals, c.title_basics)


def run_title_detail_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide title table, write it under the checkpoint root and return it."""
    c = Catalog(spark, tables_dir)
    wide = title_detail_wide(c.title_basics, c.title_ratings, c.title_episode, c.title_crew, c.name_basics)
    return write_table(wide, fresh_dir(spark, "title_detail_wide"))
