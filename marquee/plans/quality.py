"""Data-quality reports: repeated rows, orphan references, dirty codes and implausible values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import Catalog
from marquee.functions.text import normalized_name
from marquee.operators.tokens import explode_tokens
from marquee.plans.analytics import write_table
from marquee.session import fresh_dir


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs compare equal), with ``dup_count`` copies seen.

    A grouped count over all columns: partial aggregation collapses copies in
    each task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("dup_count"))


DEDUPE_TITLE_AKAS_SQL = "SELECT *, count(*) AS dup_count FROM title_akas GROUP BY ALL"
DEDUPE_TITLE_PRINCIPALS_SQL = "SELECT *, count(*) AS dup_count FROM title_principals GROUP BY ALL"


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, distinct first-column values and repeated keys."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_k"), F.count(F.lit(1)).alias("_d"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("key_values"),
            F.count_if(F.col("_k") > 1).alias("repeated_keys"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "key_values", "repeated_keys")


def _dup_sql(t: str, key: str) -> str:
    return (f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {t})) AS key_values, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {t} GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys "
            f"FROM {t}")


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(_dup_sql(t, s.fieldNames()[0]) for t, s in schemas.TABLES.items())


# Child column -> parent key column for every reference between catalog tables;
# list columns hold comma-separated references.
REFERENCES = [
    ("title_akas", "titleId", False, "title_basics", "tconst"),
    ("title_ratings", "tconst", False, "title_basics", "tconst"),
    ("title_episode", "tconst", False, "title_basics", "tconst"),
    ("title_episode", "parentTconst", False, "title_basics", "tconst"),
    ("title_principals", "tconst", False, "title_basics", "tconst"),
    ("title_principals", "nconst", False, "name_basics", "nconst"),
    ("title_crew", "directors", True, "name_basics", "nconst"),
    ("title_crew", "writers", True, "name_basics", "nconst"),
    ("name_basics", "knownForTitles", True, "title_basics", "tconst"),
]


def orphan_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference (child.column): references, those pointing at no parent key, and distinct such values.

    References are first counted per value, so the anti-join against the
    parent keys sees each value once.
    """
    parts = []
    for child, col, is_list, parent, pkey in REFERENCES:
        src = tables[child].select(col)
        refs = (explode_tokens(src, col, "_v", keep=[]) if is_list
                else src.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")))
        per_value = refs.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[parent].select(F.col(pkey).alias("_v")).distinct().withColumn("_p", F.lit(1))
        marked = per_value.join(keys, "_v", "left")
        parts.append(marked.agg(
            F.lit(f"{child}.{col}").alias("relation"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_refs"),
            F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
            F.count_if(F.col("_p").isNull()).alias("orphan_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _orphan_sql(child, col, is_list, parent, pkey):
    refs = (f"SELECT r.v FROM {child}, unnest(string_split({col}, ',')) AS r(v) WHERE {col} IS NOT NULL" if is_list
            else f"SELECT {col} AS v FROM {child} WHERE {col} IS NOT NULL")
    return (f"SELECT '{child}.{col}' AS relation, count(*) AS child_refs, "
            f"count(*) FILTER (WHERE p.k IS NULL) AS orphan_refs, "
            f"count(DISTINCT CASE WHEN p.k IS NULL THEN r.v END) AS orphan_keys "
            f"FROM ({refs}) r LEFT JOIN (SELECT DISTINCT {pkey} AS k FROM {parent}) p ON r.v = p.k")


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(_orphan_sql(*r) for r in REFERENCES)


def possible_duplicate_titles(title_basics: DataFrame) -> DataFrame:
    """Groups of two or more non-episode titles sharing normalized name, start year and type.

    The name key (NFKC, case folded, trimmed, spaces collapsed) is computed by
    an Arrow-batched pandas UDF; grouping is a plain Spark aggregate.
    """
    rows = title_basics.where(
        F.col("primaryTitle").isNotNull() & F.col("startYear").isNotNull() & F.col("titleType").isNotNull()
        & (F.col("titleType") != "tvEpisode")
    ).select("tconst", "startYear", "titleType", normalized_name("primaryTitle").alias("norm_title"))
    groups = rows.groupBy("norm_title", "startYear", "titleType").agg(
        F.countDistinct("tconst").alias("n"), F.array_sort(F.collect_set("tconst")).alias("tconsts"))
    return groups.where(F.col("n") >= 2).select("norm_title", "startYear", "titleType", "n", "tconsts")


# Two to four upper-case ASCII letters: the shape of a clean region code.
CLEAN_REGION = r"^[A-Z]{2,4}\z"


def region_code_anomalies(title_akas: DataFrame) -> DataFrame:
    """Region values that are not clean upper-case codes, their row counts and a suggested fix."""
    counts = title_akas.where(F.col("region").isNotNull() & ~F.col("region").rlike(CLEAN_REGION)).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"))
    fixed = F.upper(F.trim(F.col("region")))
    return counts.select("region", "rows", F.when(fixed.rlike(CLEAN_REGION), fixed).alias("suggested"))


REGION_CODE_ANOMALIES_SQL = """
SELECT region, count(*) AS rows,
  CASE WHEN regexp_full_match(upper(trim(region)), '[A-Z]{2,4}') THEN upper(trim(region)) END AS suggested
FROM title_akas WHERE region IS NOT NULL AND NOT regexp_full_match(region, '[A-Z]{2,4}') GROUP BY region
"""


def genre_token_anomalies(title_basics: DataFrame) -> DataFrame:
    """Titles whose genre list has empty, padded, lower-case or repeated tokens; one row per issue."""
    tok = explode_tokens(title_basics.select("tconst", "genres"), "genres", "token", keep=["tconst", "genres"])
    t = F.col("token")
    issue = F.explode(F.array(
        F.when(F.length(t) == 0, F.lit("empty")),
        F.when((F.length(t) > 0) & (t.rlike(r"^\s") | t.rlike(r"\s\z")), F.lit("padded")),
        F.when(F.substring(t, 1, 1).rlike(r"^\p{Ll}\z"), F.lit("lowercase")),
    )).alias("issue")
    per_token = tok.select("tconst", "genres", issue).where(F.col("issue").isNotNull())
    split = F.split("genres", ",", -1)
    repeated = (title_basics.where(F.col("genres").isNotNull() & (F.size(F.array_distinct(split)) < F.size(split)))
                .select("tconst", F.lit("repeated").alias("issue"), "genres"))
    return per_token.unionByName(repeated).distinct().select("tconst", "issue", "genres")


GENRE_TOKEN_ANOMALIES_SQL = """
SELECT DISTINCT tconst, issue, genres FROM (
  SELECT tconst, genres, CASE WHEN length(t) = 0 THEN 'empty' END AS issue FROM title_basics, unnest(string_split(genres, ',')) AS x(t)
  UNION ALL SELECT tconst, genres, CASE WHEN length(t) > 0 AND (regexp_matches(t, '^\\s') OR regexp_matches(t, '\\s$')) THEN 'padded' END FROM title_basics, unnest(string_split(genres, ',')) AS x(t)
  UNION ALL SELECT tconst, genres, CASE WHEN length(t) > 0 AND lower(t[1]) = t[1] AND upper(t[1]) <> t[1] THEN 'lowercase' END FROM title_basics, unnest(string_split(genres, ',')) AS x(t)
  UNION ALL SELECT tconst, genres, CASE WHEN len(list_distinct(string_split(genres, ','))) < len(string_split(genres, ',')) THEN 'repeated' END FROM title_basics WHERE genres IS NOT NULL
) WHERE issue IS NOT NULL
"""


def episode_numbering_gaps(title_episode: DataFrame) -> DataFrame:
    """Per (series, season): episodes, distinct numbers, highest number, missing and repeated numbers."""
    rows = title_episode.where(F.col("seasonNumber").isNotNull() & (F.col("episodeNumber") >= 1))
    agg = rows.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"), F.countDistinct("episodeNumber").alias("distinct_numbers"),
        F.max("episodeNumber").alias("max_number"))
    return agg.select("parentTconst", "seasonNumber", "episodes", "distinct_numbers", "max_number",
                      (F.col("max_number") - F.col("distinct_numbers")).alias("missing"),
                      (F.col("episodes") - F.col("distinct_numbers")).alias("repeated"))


EPISODE_NUMBERING_GAPS_SQL = """
SELECT parentTconst, seasonNumber, count(*) AS episodes, count(DISTINCT episodeNumber) AS distinct_numbers,
  max(episodeNumber) AS max_number, max(episodeNumber) - count(DISTINCT episodeNumber) AS missing,
  count(*) - count(DISTINCT episodeNumber) AS repeated
FROM title_episode WHERE seasonNumber IS NOT NULL AND episodeNumber >= 1 GROUP BY parentTconst, seasonNumber
"""


def implausible_values_report(title_basics: DataFrame, title_ratings: DataFrame, name_basics: DataFrame,
                              title_episode: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Rows breaking each plausibility rule (NULL never breaks a rule); every rule gets a row."""
    b, r, n, e = title_basics, title_ratings, name_basics, title_episode
    col = F.col
    checks = [
        (b, [("adult_flag", ~col("isAdult").isin(0, 1)),
             ("future_start", col("startYear") > as_of_year),
             ("end_before_start", col("endYear") < col("startYear")),
             ("runtime", (col("runtimeMinutes") < 1) | (col("runtimeMinutes") > 1440))]),
        (n, [("death_before_birth", col("deathYear") < col("birthYear"))]),
        (r, [("rating_range", (col("averageRating") < 1) | (col("averageRating") > 10)),
             ("votes", col("numVotes") < 0)]),
        (e, [("episode_number", (col("episodeNumber") < 1) | (col("episodeNumber") > 100000))]),
    ]
    parts = []
    for df, rules in checks:
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
        parts.append(counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, rows)"))
    return reduce(DataFrame.unionByName, parts)


IMPLAUSIBLE_VALUES_REPORT_SQL = """
SELECT 'adult_flag' AS rule, count(*) FILTER (WHERE isAdult NOT IN (0, 1)) AS rows FROM title_basics
UNION ALL SELECT 'future_start', count(*) FILTER (WHERE startYear > 2026) FROM title_basics
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE endYear < startYear) FROM title_basics
UNION ALL SELECT 'runtime', count(*) FILTER (WHERE runtimeMinutes < 1 OR runtimeMinutes > 1440) FROM title_basics
UNION ALL SELECT 'death_before_birth', count(*) FILTER (WHERE deathYear < birthYear) FROM name_basics
UNION ALL SELECT 'rating_range', count(*) FILTER (WHERE averageRating < 1 OR averageRating > 10) FROM title_ratings
UNION ALL SELECT 'votes', count(*) FILTER (WHERE numVotes < 0) FROM title_ratings
UNION ALL SELECT 'episode_number', count(*) FILTER (WHERE episodeNumber < 1 OR episodeNumber > 100000) FROM title_episode
"""


# --- jobs -------------------------------------------------------------------

def run_dedupe_title_akas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated localized-name table under the checkpoint root and return it."""
    return write_table(dedupe_rows(Catalog(spark, tables_dir).title_akas), fresh_dir(spark, "dedupe_title_akas"))


def run_dedupe_title_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated credit table under the checkpoint root and return it."""
    return write_table(dedupe_rows(Catalog(spark, tables_dir).title_principals), fresh_dir(spark, "dedupe_title_principals"))


def run_duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_row_report(Catalog(spark, tables_dir).bind_all())


def run_orphan_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_reference_report(Catalog(spark, tables_dir).bind_all())


def run_possible_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possible_duplicate_titles(Catalog(spark, tables_dir).title_basics)


def run_region_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_code_anomalies(Catalog(spark, tables_dir).title_akas)


def run_genre_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_token_anomalies(Catalog(spark, tables_dir).title_basics)


def run_episode_numbering_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episode_numbering_gaps(Catalog(spark, tables_dir).title_episode)


def run_implausible_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return implausible_values_report(c.title_basics, c.title_ratings, c.name_basics, c.title_episode)
