"""Physical plans: top-k without a full sort, filters pushed into the scan, no Python on the hot path."""

import pytest

from marquee.catalog import Catalog
from marquee.plans import analytics, catalog_reports as cr


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def c(spark, data_root):
    return Catalog(spark, f"{data_root}/sf0.01")


def test_top_k_plans_as_take_ordered(c):
    for df in [cr.titles_per_year(c.title_basics), cr.newest_in_genre(c.title_basics),
               cr.titles_by_region_count(c.title_akas, c.title_basics)]:
        assert "TakeOrderedAndProject" in plan(df)


def test_filters_and_columns_reach_the_scan(c):
    p = plan(cr.region_title_count(c.title_akas, "UA"))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,UA)]" in p
    assert "ReadSchema: struct<region:string>" in p


def test_catalog_reports_stay_in_the_jvm(c):
    b, a, r = c.title_basics, c.title_akas, c.title_ratings
    for df in [cr.votes_rank_by_genre(b, r), cr.genre_rating_stats(b, r), cr.top_directors(c.title_crew, c.name_basics),
               analytics.type_year_rollup(b, r), analytics.genre_pair_cooccurrence(b)]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_genre_stats_have_no_window(c):
    p = plan(cr.genre_rating_stats(c.title_basics, c.title_ratings))
    assert "Window" not in p
    assert "partial_avg" in p or "partial_" in p


def test_dense_rank_window_reads_distinct_pairs_only(c):
    p = plan(cr.runtime_rank_by_type(c.title_basics))
    window_input = p[p.index("Window [dense_rank"):]
    # Below the window sits the distinct (type, runtime) aggregate, not the raw rows.
    assert window_input.index("HashAggregate(keys=[_g") < window_input.index("FileScan")


def _subtrees(plan_text, marker):
    lines = plan_text.splitlines()
    for i, line in enumerate(lines):
        if marker in line:
            indent = len(line) - len(line.lstrip(" :|+-"))
            sub = [line]
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :|+-")) <= indent:
                    break
                sub.append(nxt)
            yield "\n".join(sub)


def test_leaderboard_lookup_never_broadcasts_the_label_table(c):
    p = plan(cr.top_directors(c.title_crew, c.name_basics))
    broadcasts = list(_subtrees(p, "BroadcastExchange"))
    assert broadcasts
    for sub in broadcasts:
        # A broadcast side holding people is first cut to the top-n ids by a semi-join.
        if "name_basics.parquet" in sub:
            assert "LeftSemi" in sub and "TakeOrderedAndProject" in sub


def test_upsert_reads_each_side_once(c):
    from marquee.plans.deliveries import upsert_from_deliveries
    merged, _ = upsert_from_deliveries(c.title_ratings, c.delivery_lines, "title_ratings")
    p = plan(merged)
    assert p.count("delivery_lines.parquet") == 1 and p.count("title_ratings.parquet") == 1


def test_delivery_parsing_stays_in_the_jvm(c):
    from marquee.plans.deliveries import classify_delivery_lines
    from marquee.sources.deliveries import parse_lines
    for df in [parse_lines(c.delivery_lines, "title_basics"), classify_delivery_lines(c.delivery_lines)]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p
