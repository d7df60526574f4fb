"""Crews and rating effects against brute force.  All rows are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marquee.operators import graph, groups
from marquee.operators.graph import GroupSums
from marquee.plans import effects


def casts(seed, titles, people):
    draw = random.Random(seed)
    regulars = [f"r{i}" for i in range(5)]
    return {f"t{i}": {p for p in regulars if i % 3 == 0 and draw.random() < 0.8} | {
        f"p{int(people * draw.random() ** 2)}" for _ in range(draw.randint(1, 5))} for i in range(titles)}


def principals(spark, cast):
    rows = [(t, p) for t, ps in cast.items() for p in ps]
    return spark.createDataFrame(rows + rows[:20], "tconst string, nconst string")


@pytest.mark.parametrize("large", [3, 100])
def test_pairs_name_every_group_that_they_share(spark, monkeypatch, large):
    monkeypatch.setattr(graph, "LARGE", large)
    cast = casts(7, 40, 9)
    links = spark.createDataFrame([(p, t) for t, ps in cast.items() for p in ps], "node string, via string")
    shared = {pair: {t for t, ps in cast.items() if ps >= {*pair}} for pair in combinations(sorted({p for ps in cast.values() for p in ps}), 2)}
    frequent = {pair: titles for pair, titles in shared.items() if len(titles) >= 3}
    rows = graph.sharing_pairs(links, 3, every_group=True).collect()
    assert sorted((r.a, r.b, r.via, r.shared) for r in rows) == sorted((*pair, t, len(ts)) for pair, ts in frequent.items() for t in ts)
    assert {(r.a, r.b): r.shared for r in graph.sharing_pairs(links, 3).collect()} == {pair: len(ts) for pair, ts in frequent.items()}


def test_search_for_crews_reads_the_credits_twice(spark):
    links = [(p, t) for t, ps in casts(3, 45, 9).items() for p in ps]
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize(links, 2).map(lambda link: read.add(1) or link)
    assert groups.closed_sets(spark.createDataFrame(rows, "node string, via string"), 3).count() > 10
    assert read.value <= 2 * len(links)


def test_effects_equal_the_dense_solution(spark):
    cast = casts(5, 80, 15)
    draw = random.Random(5)
    ratings = {t: draw.choice([None, 2.5, 5.0, 8.0, 9.5]) for t in [*cast, "nobody"]}
    people = sorted({p for t, ps in cast.items() for p in ps if ratings[t]})
    rated = [t for t in cast if ratings[t]]
    a = np.array([[p in cast[t] for p in people] for t in rated], float)
    r = np.array([ratings[t] for t in rated])
    exact = np.linalg.solve(a.T @ a + 2 * np.eye(len(people)), a.T @ (r - r.mean()))
    found = {x.nconst: x for x in effects.person_rating_effects(
        spark.createDataFrame(list(ratings.items()), "tconst string, averageRating float"), principals(spark, cast),
        spark.createDataFrame([("r0", "Ann")], "nconst string, primaryName string"), penalty=2.0).collect()}
    assert sorted(found) == people and found["r0"].primaryName == "Ann" and found["r1"].primaryName is None
    assert [found[p].effect for p in people] == pytest.approx(list(exact), rel=1e-3, abs=1e-6)
    assert [found[p].titles for p in people] == list(a.sum(0)) and found["r1"].mean_rating == pytest.approx(r[a[:, people.index("r1")] > 0].mean())


def test_sums_per_group_with_busy_members(spark):
    links = [(n, v) for n in range(60) for v in range(40) if n == 0 or (n * v) % 11 == 3 or v == n]
    sums = GroupSums(spark.createDataFrame(links, "node int, via int"))
    total = Counter()
    for n, v in links:
        total[v] += n + 0.5
    got = sums.of_members(spark.range(60).selectExpr("CAST(id AS int) AS node", "id + 0.5D AS way"), "way").collect()
    assert sorted((r.node, r.part) for r in got) == sorted((n, total[v]) for n, v in links)
    assert 0 < sums.calm_links.count() < len(links) == sums.calm_links.count() + sums.busy_links.count()
