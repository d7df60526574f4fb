"""Approximate statistics within their stated bounds, title search, near duplicates and the rating model."""

import itertools
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from marquee.plans import approx, model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return {n: spark.read.parquet(f"{d}/{n}.parquet") for n in
            ["title_basics", "title_akas", "title_ratings", "title_principals", "title_crew"]}


def test_distinct_regions_within_bound(t):
    akas = t["title_akas"]
    exact = akas.where(F.col("region").isNotNull()).groupBy("titleId").agg(F.countDistinct("region").alias("x"))
    est = approx.approx_distinct_regions_per_title(akas)
    j = exact.join(est, "titleId", "full")
    assert j.where(F.col("x").isNull() | F.col("regions_est").isNull()).count() == 0
    assert j.where(F.abs(F.col("regions_est") - F.col("x")) > F.greatest(F.lit(1.0), 0.05 * F.col("x"))).count() == 0


def test_people_per_category_within_bound(t):
    p = t["title_principals"]
    exact = {r[0]: (r[1], r[2]) for r in p.groupBy("category").agg(F.count(F.lit(1)), F.countDistinct("nconst")).collect()}
    for cat, rows, est in approx.approx_distinct_people_per_category(p).collect():
        assert rows == exact[cat][0]
        assert abs(est - exact[cat][1]) <= 0.02 * exact[cat][1]


def test_top_regions_bounds(t):
    akas = t["title_akas"].where(F.col("region").isNotNull())
    n = akas.count()
    exact = {r[0]: r[1] for r in akas.groupBy("region").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_regions(t["title_akas"]).collect()}
    assert all(reg in got for reg, c in exact.items() if c >= 0.01 * n)
    assert all(exact[reg] >= 0.005 * n and abs(c - exact[reg]) <= 0.001 * n for reg, c in got.items())


def test_vote_quantiles_bounds(t):
    b, r = t["title_basics"], t["title_ratings"]
    got = approx.approx_vote_quantiles_by_genre(b, r).collect()
    rows = (b.join(r.where(F.col("numVotes").isNotNull()), "tconst")
            .select(F.explode(F.split("genres", ",", -1)).alias("g"), "numVotes").collect())
    values = {}
    for g, v in rows:
        values.setdefault(g, []).append(v)
    assert {g for g, *_ in got} == set(values)
    for g, n, p50, p90 in got:
        vs = sorted(values[g])
        assert n == len(vs)
        for q, p in ((0.5, p50), (0.9, p90)):
            assert p in vs
            below = sum(1 for v in vs if v < p)
            at_or_below = sum(1 for v in vs if v <= p)
            # The ranks p occupies (below + 1 .. at_or_below) overlap q*n +- 0.01*n.
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_model_learns_a_planted_signal(spark):
    # Made-up catalog where the rating is a function of runtime and genre plus small noise.
    import random
    rnd = random.Random(1)
    basics, ratings = [], []
    for i in range(3000):
        runtime = rnd.randint(20, 200)
        genre = rnd.choice(["Drama", "Comedy", "Horror"])
        rating = 3 + runtime / 50 + {"Drama": 1.5, "Comedy": 0.5, "Horror": -1.0}[genre] + rnd.gauss(0, 0.2)
        tc = f"tt{i:09d}"
        basics.append((tc, "movie", "x", "x", 0, 2000, None, runtime, genre))
        ratings.append((tc, float(rating), 10))
    from marquee import schemas
    b = spark.createDataFrame(basics, schemas.TITLE_BASICS)
    r = spark.createDataFrame(ratings, schemas.TITLE_RATINGS)
    p = spark.createDataFrame([], schemas.TITLE_PRINCIPALS)
    c = spark.createDataFrame([], schemas.TITLE_CREW)
    for kind in ("linear", "gbt"):
        out = model.rating_prediction_model(b, r, p, c, kind=kind)
        mean = out.where("split = 'train'").agg(F.avg("averageRating")).first()[0]
        m = out.where("split = 'test'").agg(
            F.sqrt(F.avg((F.col("prediction") - F.col("averageRating")) ** 2)),
            F.sqrt(F.avg((F.lit(mean) - F.col("averageRating")) ** 2))).first()
        assert m[0] < 0.5 * m[1]


def test_model_on_catalog_is_no_worse_than_the_mean(t):
    out = model.rating_prediction_model(t["title_basics"], t["title_ratings"], t["title_principals"], t["title_crew"])
    assert out.count() == t["title_ratings"].where(F.col("averageRating").isNotNull()).join(
        t["title_basics"], "tconst", "left_semi").count()
    mean = out.where("split = 'train'").agg(F.avg("averageRating")).first()[0]
    m = out.where("split = 'test'").agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("averageRating")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("averageRating")) ** 2))).first()
    assert m[0] <= 1.02 * m[1]


def test_possible_duplicates_ignore_case_form_and_spacing(spark):
    from marquee.plans import quality
    # Made-up titles: composed and decomposed accents, case and spacing variants of one name.
    rows = [("t1", "Café  Noir", 1999, "movie"), ("t2", "CAFÉ noir ", 1999, "movie"),
            ("t3", "café noir", 1999, "movie"), ("t4", "café noir", 2000, "movie"),
            ("t5", "café noir", 1999, "tvEpisode"), ("t6", "café noir", 1999, "short"),
            ("t7", None, 1999, "movie")]
    df = spark.createDataFrame(rows, "tconst string, primaryTitle string, startYear int, titleType string")
    got = [tuple(r) for r in quality.possible_duplicate_titles(df).collect()]
    assert got == [("café noir", 1999, "movie", 3, ["t1", "t2", "t3"])]


def test_too_many_genres_are_refused(spark, data_root, monkeypatch):
    monkeypatch.setattr(model, "MOST_GENRES", 3)
    with pytest.raises(ValueError, match="genre tokens"):
        model.run_rating_prediction_model(spark, f"{data_root}/sf0.001")
