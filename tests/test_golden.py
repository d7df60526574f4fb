"""Hand-made catalog rows with known answers (the reports' tricky semantics pinned down)."""

import pytest

from marquee import schemas
from marquee.plans import catalog_reports as cr

# Made-up rows for the test; '|' separates fields and \N is NULL.
ROWS = {
    "title_basics": """
t1|movie|Alpha|Alpha|0|2001|\\N|120|Action,History
t2|movie|Beta|Beta|1|2001|\\N|120|Action
t3|movie|Gamma|Gamma|2019|1999|\\N|90|Musical
t4|short|Delta|Delta|0|\\N|\\N|10|Music,Action
t5|tvSeries|Epsilon|Epsilon|\\N|2010|2012|\\N|\\N
t6|movie|\\N|Zeta|0|2020|\\N|200|Music
t7|\\N|Eta|Eta|0|1999|\\N|30|History,History""",
    "title_ratings": """
t1|8.5|100
t2|7.5|100
t3|6.0|5
t4|\\N|40
t5|9.0|7
t7|4.0|\\N
t9|5.0|1""",
    "title_akas": """
t1|1|Альфа|UA|uk|\\N|\\N|0
t1|2|Alpha|US|\\N|\\N|\\N|0
t1|3|Alpha|\\N|\\N|original|\\N|1
t2|1|Beta Z|UA|\\N|\\N|\\N|0
t2|2|Beta A|UA|\\N|\\N|\\N|0
t2|3|Beta M|UA|\\N|\\N|\\N|0
t3|1|Gamma UA|UA|\\N|\\N|\\N|0
t5|1|Epsilon UA|UA|\\N|\\N|\\N|0
t9|1|Orphan|US|\\N|\\N|\\N|0""",
    "title_episode": """
e1|t9|1|1
e2|t9|1|2
e3|t9|2|1
e4|t5|1|1
e5|t5|\\N|2
e6|t5|1|\\N
e7|t1|1|1""",
    "title_principals": """
t1|1|n1|composer|\\N|\\N
t1|2|n1|composer|theme|\\N
t2|1|n2|composer|\\N|\\N
t2|2|n3|actor|\\N|["Hero"]
t3|1|n2|Composer|\\N|\\N
t9|1|n1|composer|\\N|\\N
t9|2|n2|composer|\\N|\\N
t9|3|n3|composer|\\N|\\N""",
    "title_crew": """
t1|n1,n2|\\N
t2|n1|n3
t3|n1,n9|\\N
t4|\\N|n3
t5|n3,n3|\\N""",
    "name_basics": """
n1|Ann Lee|1960|\\N|director,composer|t1,t2
n2|Bo Kim|\\N|\\N|director|t1
n3|Bo Kim|1940|2010|actor|\\N""",
}


def _value(text, typ):
    if text == "\\N":
        return None
    name = typ.simpleString()
    if name == "int":
        return int(text)
    if name == "float":
        return float(text)
    return text


@pytest.fixture(scope="module")
def t(spark):
    out = {}
    for name, block in ROWS.items():
        schema = schemas.TABLES[name]
        rows = [tuple(_value(v, f.dataType) for v, f in zip(line.split("|"), schema.fields))
                for line in block.strip().splitlines()]
        out[name] = spark.createDataFrame(rows, schema)
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_adult_titles_in_region(t):
    got = rows(cr.adult_titles_in_region(t["title_basics"], t["title_akas"], "UA", 10))
    assert got == [("t2", "Beta A", "Beta"), ("t3", "Gamma UA", "Gamma")]


def test_runtime_rank_by_type(t):
    got = sorted(rows(cr.runtime_rank_by_type(t["title_basics"])), key=str)
    assert got == sorted([("t1", "movie", "Alpha", 120, 1), ("t2", "movie", "Beta", 120, 1),
                          ("t3", "movie", "Gamma", 90, 2), ("t4", "short", "Delta", 10, 1),
                          ("t7", None, "Eta", 30, 1)], key=str)
    one = sorted(rows(cr.runtime_rank_one_type(t["title_basics"], "movie")))
    assert one == [("t1", "movie", "Alpha", 120, 1), ("t2", "movie", "Beta", 120, 1), ("t3", "movie", "Gamma", 90, 2)]


def test_votes_rank_by_genre(t):
    got = sorted(rows(cr.votes_rank_by_genre(t["title_basics"], t["title_ratings"])), key=str)
    exp = [("Action", "t1", "Alpha", 100, 1), ("Action", "t2", "Beta", 100, 1), ("Action", "t4", "Delta", 40, 2),
           ("History", "t1", "Alpha", 100, 1), ("History", "t7", "Eta", None, 2), ("History", "t7", "Eta", None, 2),
           ("Music", "t4", "Delta", 40, 1), ("Musical", "t3", "Gamma", 5, 1)]
    assert got == sorted(exp, key=str)
    one = sorted(rows(cr.votes_rank_one_genre(t["title_basics"], t["title_ratings"], "History")), key=str)
    assert one == sorted([e for e in exp if e[0] == "History"], key=str)


def test_leaderboards(t):
    b = t["title_basics"]
    assert rows(cr.titles_by_region_count(t["title_akas"], b, 3)) == [("t2", 3, "Beta"), ("t1", 2, "Alpha"), ("t3", 1, "Gamma")]
    assert rows(cr.series_by_episode_count(t["title_episode"], b, 2)) == [("t5", 2, "Epsilon")]
    assert rows(cr.series_by_episode_count(t["title_episode"], b, 3)) == [("t5", 2, "Epsilon"), ("t1", 1, "Alpha")]
    assert rows(cr.titles_by_composer_count(t["title_principals"], b, 2)) == [("t1", 2, "Alpha"), ("t2", 1, "Beta")]
    assert rows(cr.titles_by_composer_count(t["title_principals"], b, 10)) == [("t1", 2, "Alpha"), ("t2", 1, "Beta")]
    assert rows(cr.top_directors(t["title_crew"], t["name_basics"], 20)) == [
        ("Ann Lee", 3), ("Bo Kim", 2), ("Bo Kim", 1), (None, 1)]


def test_years_and_genres(t):
    b, r = t["title_basics"], t["title_ratings"]
    assert rows(cr.titles_per_year(b, 3)) == [(2020, 1), (2010, 1), (2001, 2)]
    assert rows(cr.titles_per_year(b, 0)) == []
    assert rows(cr.top_rated_in_genre(b, r, "Action", 10)) == [("Alpha", 8.5, "Action"), ("Beta", 7.5, "Action"),
                                                               ("Delta", None, "Action")]
    assert rows(cr.top_rated_in_genre(b, r, "History", 10)) == [("Alpha", 8.5, "History"), ("Eta", 4.0, "History"),
                                                                ("Eta", 4.0, "History")]
    assert rows(cr.top_rated_in_genre(b, r, "Music", 10)) == [("Delta", None, "Music")]
    assert rows(cr.newest_in_genre(b, "Music", 20)) == [(None, 2020), ("Gamma", 1999)]
    assert rows(cr.genre_rating_stats(b, r, 3)) == [("Action", 8.0, 3, 7.5, 8.5), ("History", 5.5, 3, 4.0, 8.5),
                                                    ("Music", None, 1, None, None)]


def test_region_count(t):
    assert rows(cr.region_title_count(t["title_akas"], "UA")) == [("UA", 6)]
    assert rows(cr.region_title_count(t["title_akas"], "XX")) == []


def test_negative_limit_is_rejected(t):
    with pytest.raises(ValueError):
        cr.titles_per_year(t["title_basics"], -1)


def test_building_blocks(t):
    b, r = t["title_basics"], t["title_ratings"]
    assert rows(cr.title_genre_tokens(b.where("tconst = 't7'"))) == [("t7", 1, "History"), ("t7", 2, "History")]
    assert rows(cr.adult_flag_titles(b.where("tconst in ('t2','t3','t5')").orderBy("tconst"))) == [
        ("t2", True), ("t3", True), ("t5", None)]
    first = {g: tc for g, tc, _, _ in rows(cr.earliest_title_per_genre(b, r))}
    assert first == {"Action": "t4", "History": "t7", "Music": "t4", "Musical": "t3"}
    one = {x[0]: x[1] for x in rows(cr.one_aka_per_title(t["title_akas"]))}
    assert one == {"t1": 1, "t2": 1, "t3": 1, "t5": 1, "t9": 1}
