"""The catalog as relational tables: keys are unique, references are valid, lists are tables of pairs.

    <folder>/<table>/refused=false   rows to load into a database
    <folder>/<table>/refused=true    rows whose title or person the catalog lacks; ``missing`` names those columns
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.lists import split_list
from marquee.session import job_dir, materialize


def list_pairs(rows: DataFrame, key: str, column: str, token: str) -> DataFrame:
    """Distinct (key, token) pairs of a comma list; tokens lose outer white space and empty ones are skipped."""
    tokens = F.transform(split_list(column), lambda x: F.regexp_replace(x, r"^\s+|\s+\z", ""))
    return rows.select(key, F.explode(tokens).alias(token)).where(F.col(token) != "").distinct()


def relational_tables(t: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Per table: its distinct rows, the columns that name titles and those that name people."""
    basics, crew, names = t["title_basics"], t["title_crew"], t["name_basics"]
    return {
        "titles": (basics.drop("genres").distinct(), [], []),
        "people": (names.drop("primaryProfession", "knownForTitles").distinct(), [], []),
        "names": (t["title_akas"].distinct(), ["titleId"], []),
        "ratings": (t["title_ratings"].distinct(), ["tconst"], []),
        "episodes": (t["title_episode"].distinct(), ["tconst", "parentTconst"], []),
        "credits": (t["title_principals"].distinct(), ["tconst"], ["nconst"]),
        "title_genres": (list_pairs(basics, "tconst", "genres", "genre"), [], []),
        "title_directors": (list_pairs(crew, "tconst", "directors", "nconst"), ["tconst"], ["nconst"]),
        "title_writers": (list_pairs(crew, "tconst", "writers", "nconst"), ["tconst"], ["nconst"]),
        "professions": (list_pairs(names, "nconst", "primaryProfession", "profession"), [], []),
        "known_for": (list_pairs(names, "nconst", "knownForTitles", "tconst"), ["tconst"], []),
    }


def check_references(rows: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Adds ``missing``, the columns whose value is not in the one column of their table, and ``refused``.

    The values that a table lacks are found first, on distinct values alone.  They are few as a rule, and rows are then not shuffled for them.
    """
    for column, keys in references.items():
        keys = keys.select(F.col(keys.columns[0]).alias(column))
        lost = materialize(rows.select(column).distinct().join(keys, column, "left_anti"), "references")
        lost = lost.select(F.col(column).alias("_value"), F.lit(True).alias(f"_{column}"))
        rows = rows.join(lost, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    missing = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), c) for c in references]).cast("array<string>"))
    return rows.withColumns({"missing": missing, "refused": F.size(missing) > 0}).drop(*[f"_{c}" for c in references])


def write_relational_catalog(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the eleven tables, replacing earlier output, and count written and refused rows."""
    spark = tables["title_basics"].sparkSession
    titles, people = tables["title_basics"].select("tconst"), tables["name_basics"].select("nconst")

    def write(item) -> None:
        name, (rows, of_titles, of_people) = item
        checked = check_references(rows, {**dict.fromkeys(of_titles, titles), **dict.fromkeys(of_people, people)})
        checked.write.mode("overwrite").partitionBy("refused").parquet(f"{folder}/{name}")

    made = relational_tables(tables)
    with ThreadPoolExecutor(max_workers=4) as pool:  # independent writes
        list(pool.map(write, made.items()))
    counts = None
    for name in made:
        one = spark.read.schema("missing array<string>, refused boolean").parquet(f"{folder}/{name}").agg(
            F.count_if(~F.col("refused")).alias("rows"), F.count_if("refused").alias("refused"))
        one = one.select(F.lit(name).alias("table_name"), "*")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_relational_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_relational_catalog(Catalog(spark, tables_dir).bind_all(), job_dir(spark, "relational_catalog"))


_PAIRS = [("title_genres", "title_basics", "tconst", "genres", ""), ("professions", "name_basics", "nconst", "primaryProfession", ""),
          ("title_directors", "title_crew", "tconst", "directors", "k IN (FROM t) AND v IN (FROM p)"),
          ("title_writers", "title_crew", "tconst", "writers", "k IN (FROM t) AND v IN (FROM p)"),
          ("known_for", "name_basics", "nconst", "knownForTitles", "v IN (FROM t)")]
_ROWS = [("titles", "SELECT DISTINCT * EXCLUDE (genres) FROM title_basics", ""),
         ("people", "SELECT DISTINCT * EXCLUDE (primaryProfession, knownForTitles) FROM name_basics", ""),
         ("names", "SELECT DISTINCT * FROM title_akas", "titleId IN (FROM t)"),
         ("ratings", "SELECT DISTINCT * FROM title_ratings", "tconst IN (FROM t)"),
         ("episodes", "SELECT DISTINCT * FROM title_episode", "tconst IN (FROM t) AND parentTconst IN (FROM t)"),
         ("credits", "SELECT DISTINCT * FROM title_principals", "tconst IN (FROM t) AND nconst IN (FROM p)")]

RELATIONAL_CATALOG_SQL = "WITH t AS (SELECT tconst FROM title_basics), p AS (SELECT nconst FROM name_basics)\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER ({valid or 'true'}) AS rows, count(*) FILTER (NOT ({valid or 'true'})) AS refused FROM ({rows})"
    for name, rows, valid in _ROWS + [
        (name, f"SELECT DISTINCT k, trim(v) AS v FROM (SELECT {key} AS k, unnest(string_split({column}, ',')) AS v FROM {table}) WHERE trim(v) <> ''", valid)
        for name, table, key, column, valid in _PAIRS])
