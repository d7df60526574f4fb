"""Refreshing the catalog as one change: merge rules, stops and reruns.  All rows are made up."""

import datetime

import pytest

from marquee import schemas
from marquee.plans import refresh

NOON = datetime.datetime(2026, 10, 5, 12)


def delivered(kind, day, lines, late=0, shard=0):
    path = f"landing/2026-10-{day:02}/{kind}-{shard}.tsv"
    return [(path, 1, "header", NOON)] + [(path, i, line, NOON + datetime.timedelta(hours=late)) for i, line in enumerate(lines, 2)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "title_ratings": [("tt1", 5.0, 10), ("tt2", 6.0, 20), ("tt3", 7.0, None)],
        "title_akas": [("tt1", 1, "One", "US", None, None, None, 0)] * 2 + [("tt1", 2, "Uno", "ES", None, None, None, 0)],
    }
    return {t: spark.createDataFrame(rows.get(t, []), s) for t, s in schemas.TABLES.items()}


@pytest.fixture(scope="module")
def lines(spark):
    rows = delivered("title.ratings", 2, ["tt1\t5.0\t10\r", "tt2\t9.0\t21", "tt4\t\\N\t", "x5\t1\t1", "tt6\t1", "", "tt7\t1.0\t12a"])
    rows += delivered("title.ratings", 1, ["tt2\t1.0\t1"], late=99)  # arrives later, yet is of an older day
    rows += delivered("title.akas", 3, ['tt1\t1\t"One"\tGB\t\\N\t\\N\t\\N\t0', "tt1\t\\N\tNone\t\\N\t\\N\t\\N\t\\N\t0", "tt8\t1\t\t\t\t\t\t"])
    return spark.createDataFrame(rows + rows[:5], "path string, line_no bigint, line string, received_at timestamp")


EXPECTED = {"title_ratings": (3, 1, 1, 4, 4), "title_akas": (2, 1, 1, 3, 1)}


def contents(catalog):
    return {t: sorted(map(str, map(tuple, df.collect()))) for t, df in catalog.items()}


def test_counts_and_rows(spark, tables, lines, tmp_path):
    report = {r.table_name: tuple(r)[1:] for r in refresh.refresh_catalog(tables, lines, str(tmp_path)).collect()}
    assert report == {t: EXPECTED.get(t, (0, 0, 0, 0, 0)) for t in schemas.TABLES}
    catalog = refresh.current_catalog(spark, str(tmp_path))
    assert {tuple(r) for r in catalog["title_ratings"].collect()} == {
        ("tt1", 5.0, 10), ("tt2", 9.0, 21), ("tt3", 7.0, None), ("tt4", None, None)}
    assert {tuple(r)[:4] for r in catalog["title_akas"].collect()} == {
        ("tt1", 1, "One", "GB"), ("tt1", 2, "Uno", "ES"), ("tt8", 1, None, None)}
    again = refresh.refresh_catalog(catalog, lines, str(tmp_path))
    assert all(r.inserted == r.changed == 0 and r.rows_before == r.rows_after for r in again.collect())
    assert contents(refresh.current_catalog(spark, str(tmp_path))) == contents(catalog)


@pytest.mark.parametrize("stop", ["title_basics", "name_basics", "report"])
def test_a_stop_leaves_the_old_catalog(spark, tables, lines, tmp_path, monkeypatch, stop):
    folder = str(tmp_path)
    assert refresh.current_catalog(spark, folder) is None
    refresh.refresh_catalog(tables, lines.limit(0), folder)
    before = contents(refresh.current_catalog(spark, folder))

    merge = refresh.merge_table
    with monkeypatch.context() as broken:
        def stopped(*args):
            if args[-1] in (stop, folder) or stop == "report" and len(args) == 2:
                raise KeyboardInterrupt(stop)
            return merge(*args)
        broken.setattr(refresh, "refresh_report" if stop == "report" else "merge_table", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_catalog(tables, lines, folder)
    assert contents(refresh.current_catalog(spark, folder)) == before

    refresh.refresh_catalog(tables, lines, folder)
    fresh = str(tmp_path / "fresh")
    refresh.refresh_catalog(tables, lines, fresh)
    assert contents(refresh.current_catalog(spark, folder)) == contents(refresh.current_catalog(spark, fresh)) != before
