"""The seven catalog schemas, in file column order, and their delivery file names."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols):
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, I, F = StringType(), IntegerType(), FloatType()

TITLE_BASICS = _schema(
    ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
    ("isAdult", I), ("startYear", I), ("endYear", I), ("runtimeMinutes", I), ("genres", S),
)
TITLE_AKAS = _schema(
    ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
    ("types", S), ("attributes", S), ("isOriginalTitle", I),
)
TITLE_RATINGS = _schema(("tconst", S), ("averageRating", F), ("numVotes", I))
TITLE_EPISODE = _schema(
    ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
)
TITLE_PRINCIPALS = _schema(
    ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S), ("characters", S),
)
TITLE_CREW = _schema(("tconst", S), ("directors", S), ("writers", S))
NAME_BASICS = _schema(
    ("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I),
    ("primaryProfession", S), ("knownForTitles", S),
)

# Table name -> schema.  Every column is nullable: file sources never enforce NOT NULL.
TABLES = {
    "title_basics": TITLE_BASICS,
    "title_akas": TITLE_AKAS,
    "title_ratings": TITLE_RATINGS,
    "title_episode": TITLE_EPISODE,
    "title_principals": TITLE_PRINCIPALS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
}

# Table name -> the dotted name its tab-separated files carry (title.basics.tsv, ...).
FILE_KINDS = {name: name.replace("_", ".", 1) for name in TABLES}
KIND_TABLES = {kind: name for name, kind in FILE_KINDS.items()}


def header_line(table: str) -> str:
    """The exact header a delivered file of this table starts with."""
    return "\t".join(TABLES[table].fieldNames())
