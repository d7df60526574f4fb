"""Related titles, characters, track records and suggestions against brute force, on rows made up here."""

import random
import re
import unicodedata

import pytest

from marquee.plans import credits

PRINCIPALS = "tconst string, ordering int, nconst string, category string, job string, characters string"


def test_characters_are_read_strictly(spark):
    lists = ['["Self"]', '["Self", "Self"]', '["Dr. \\"No\\"", " caf\\u00e9 "]', "['Self']", '["a", 1]', '"Self"', "[]", "[", '["x"] y',
             '["\\ud83d\\ude00", "\\ud800"]', None, '["a", null]']
    rows = [(f"t{i}", 1, f"p{i % 2}", "self", None, text) for i, text in enumerate(lists)] + [("t0", 2, "p9", "actor", None, '["Self"]')]
    names = spark.createDataFrame([("p0", "Zoe"), ("p1", None)], "nconst string, primaryName string")
    found = {r.character: tuple(r)[1:] for r in credits.character_portrayals(spark.createDataFrame(rows * 2, PRINCIPALS), names).collect()}
    assert found == {
        "Self": (2, 3, "p0", "Zoe", 1), 'Dr. "No"': (1, 1, "p0", "Zoe", 1), " café ": (1, 1, "p0", "Zoe", 1),
        "😀": (1, 1, "p1", None, 1), "�": (1, 1, "p1", None, 1)}


def test_the_most_frequent_player_is_named(spark):
    rows = [(f"t{i}", 1, "b" if i < 3 else "a" if i < 6 else "c", "actor", None, '["Ann"]') for i in range(8)]
    row = credits.character_portrayals(spark.createDataFrame(rows, PRINCIPALS), spark.createDataFrame([], "nconst string, primaryName string")).first()
    assert tuple(row) == ("Ann", 8, 3, "a", None, 3)


def test_track_records_never_see_the_same_or_a_later_year(spark):
    draw = random.Random(2)
    titles = {f"t{i:02}": draw.choice([None, 1990, 1991, 1992, 1995]) for i in range(60)}
    ratings = {t: draw.choice([None, 2.0, 5.0, 9.0]) for t in titles if draw.random() < 0.7}
    cast = {(t, f"p{draw.randint(0, 5)}") for t in titles for _ in range(2)}
    directors = {t: [f"p{draw.randint(0, 3)}" for _ in range(draw.randint(1, 3))] for t in titles}
    directed = {(t, p) for t, ps in directors.items() for p in ps}

    def record(credited, title):
        found = []
        for person in {p for t, p in credited if t == title}:
            earlier = [ratings[t] for t, p in credited if p == person and titles[t] and titles[t] < titles[title] and ratings.get(t)]
            if earlier:
                found.append(sum(earlier) / len(earlier))
        return len(found), sum(found) / len(found) if found else None

    out = credits.title_track_record(
        spark.createDataFrame(list(titles.items()), "tconst string, startYear int"),
        spark.createDataFrame(list(ratings.items()), "tconst string, averageRating float"),
        spark.createDataFrame([(t, p) for t, p in cast] * 2, "tconst string, nconst string"),
        spark.createDataFrame([(t, ",".join(ps)) for t, ps in directors.items()], "tconst string, directors string")).collect()
    assert len(out) == sum(y is not None for y in titles.values())
    for r in out:
        assert (r.cast_known, r.directors_known) == (record(cast, r.tconst)[0], record(directed, r.tconst)[0])
        assert r.cast_record == pytest.approx(record(cast, r.tconst)[1])
        assert r.director_record == pytest.approx(record(directed, r.tconst)[1])


@pytest.fixture(scope="module")
def titles(spark):
    basics = [("t1", "Straße  ", "straße"), ("t2", " STRASSE 2", None), ("t3", "ﬁlm", "Film\t\tnoir"), ("t4", None, "x" * 400), ("t5", " ", "")]
    akas = [("t1", "Street"), ("t1", "Street"), ("t9", "Street"), ("t5", None)]
    ratings = [("t2", 7), ("t3", None)]
    return (spark.createDataFrame(basics, "tconst string, primaryTitle string, originalTitle string"),
            spark.createDataFrame(akas, "titleId string, title string"), spark.createDataFrame(ratings, "tconst string, numVotes int"))
