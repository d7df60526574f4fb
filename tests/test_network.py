"""The co-credit network queries against brute-force versions computed in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from marquee.operators.graph import connected_components
from marquee.session import materialize_by


def _graph(rows):
    by_title = defaultdict(set)
    nodes = set()
    for t, n in rows:
        by_title[t].add(n)
        nodes.add(n)
    adj = defaultdict(set)
    for people in by_title.values():
        for a in people:
            for b in people:
                if a != b:
                    adj[a].add(b)
    return nodes, adj


@pytest.fixture(scope="module")
def principals(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/title_principals.parquet")


@pytest.fixture(scope="module")
def graph(principals):
    rows = [(r.tconst, r.nconst) for r in principals.select("tconst", "nconst").collect()]
    return _graph(rows)


def test_components_fail_rather_than_stop_early(spark):
    chain = spark.range(64).selectExpr("id AS a", "id + 1 AS b")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
    assert {r.component for r in connected_components(chain).collect()} == {0}


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_tables_in_buckets_are_joined_where_they_are(spark):
    links = spark.range(500).selectExpr("id % 7 AS node", "id AS via")
    kept = materialize_by(links, "node")
    assert sorted(kept.collect()) == sorted(links.collect())
    few = spark.range(5).selectExpr("id AS node").hint("merge")
    assert shuffles(kept.join(few, "node")) == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
