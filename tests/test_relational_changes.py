"""Relational tables, changes of reports and trending titles.  All rows are made up."""

import datetime
from collections import Counter

import pytest

from marquee import schemas
from marquee.catalog import Catalog
from marquee.plans import changes, refresh, relational, trending
from marquee.session import materialize

LINES = "path string, line_no bigint, line string, received_at timestamp"
NOON = datetime.datetime(2026, 10, 5, 12)


def catalog(spark, **rows):
    return {t: spark.createDataFrame([(*r, *[None] * (len(s) - len(r))) for r in rows.get(t, [])], s) for t, s in schemas.TABLES.items()}


def test_refused_rows_name_what_is_missing(spark, tmp_path):
    tables = catalog(
        spark, title_basics=[("t1", *[None] * 7, " Drama ,,War,Drama"), ("t2",)], name_basics=[("p1", "Ann", None, None, "actor,", "t1,t9,t9")],
        title_episode=[("t2", "t1"), ("t8", "t9")], title_principals=[("t1", 1, "p1")] * 2 + [("t1", 2, "p9"), ("t9", 1, "p9")],
        title_crew=[("t1", "p1, p1,p7", "")])
    for _ in range(2):  # a rerun replaces the tables
        counts = {r.table_name: (r.rows, r.refused) for r in relational.write_relational_catalog(tables, str(tmp_path)).collect()}
    assert counts == {
        "titles": (2, 0), "people": (1, 0), "names": (0, 0), "ratings": (0, 0), "episodes": (1, 1), "credits": (1, 2), "title_genres": (2, 0),
        "title_directors": (1, 1), "title_writers": (0, 0), "professions": (1, 0), "known_for": (1, 1)}
    refused = spark.read.parquet(str(tmp_path / "credits" / "refused=true"))
    assert {(r.tconst, r.ordering, *r.missing) for r in refused.collect()} == {("t1", 2, "nconst"), ("t9", 1, "tconst", "nconst")}
    assert [tuple(r)[:2] for r in spark.read.parquet(str(tmp_path / "episodes" / "refused=false")).collect()] == [("t2", "t1")]


def rounded(df):
    return Counter(tuple(round(v, 6) if kind == "double" and v is not None else v for v, (_, kind) in zip(r, df.dtypes)) for r in df.collect())


def test_both_versions_of_a_table_are_written_as_one(spark, data_root, tmp_path, monkeypatch):
    written = []
    for name in ("materialize", "materialize_by"):
        def write(df, *parts, _write=getattr(changes, name, None)):
            table = _write(df, *parts)
            written.append(table)
            return table
        monkeypatch.setattr(changes, name, write, raising=False)
    c = Catalog(spark, f"{data_root}/sf0.001")
    tables = c.bind_all()
    changes.report_changes(tables, c.delivery_lines, str(tmp_path))
    changed = sum(refresh.merge_table(df, c.delivery_lines, t)[0].where("change != 'kept'").count() for t, df in tables.items())
    assert sum(df.count() for df in written) <= sum(df.distinct().count() for df in tables.values()) + changed


def test_rows_that_no_report_reads_are_not_kept(spark, data_root, tmp_path, monkeypatch):
    written, write = [], changes.materialize
    monkeypatch.setattr(changes, "materialize", lambda df, *parts: written.append(write(df, *parts)) or written[-1])
    c = Catalog(spark, f"{data_root}/sf0.001")
    tables = c.bind_all()
    changes.report_changes(tables, c.delivery_lines, str(tmp_path))
    for column, unread in (("category", "category != 'composer'"), ("region", "region IS NULL"), ("episodeNumber", "episodeNumber IS NULL")):
        kept = next(df for df in written if column in df.columns)
        assert kept.where(unread).isEmpty() and not kept.isEmpty()


def test_no_deliveries_change_nothing(spark, data_root, tmp_path):
    c = Catalog(spark, f"{data_root}/odd")
    out = changes.report_changes(c.bind_all(), c.delivery_lines.limit(0), str(tmp_path)).collect()
    assert len(out) == 12 and all(r.added == r.removed == 0 and r.rows_before == r.rows_after for r in out)


def test_trending_over_gaps_and_late_lines(spark):
    def line(day, text, hour=0, no=2):
        return f"in/2026-10-{day:02}/title.ratings-1.tsv", no, text, NOON + datetime.timedelta(hours=hour)
    rows = [line(1, "tt1\t5\t110\r"), line(3, "tt1\t5\t90", hour=1), line(3, "tt1\t5\t130", hour=2), line(3, "tt2\t\\N\t7", no=3),
            line(4, "tt3\t5\t1\t", no=4), line(4, "tt4\tx\t1", no=5), line(4, "nm5\t5\t1", no=6), line(6, "header", no=1)]
    out = trending.trending_titles(
        spark.createDataFrame(rows + rows[:3], LINES), spark.createDataFrame([("tt1", 100)], "tconst string, numVotes int"),
        spark.createDataFrame([("tt1", "One")], "tconst string, primaryTitle string"), days=2)
    assert sorted((r.day.day, *tuple(r)[1:]) for r in out.collect()) == [
        (1, 1, "tt1", "One", 110, 10), (2, 1, "tt1", "One", 110, 10), (3, 1, "tt1", "One", 130, 20), (3, 2, "tt2", None, 7, 7),
        (4, 1, "tt1", "One", 130, 20), (4, 2, "tt2", None, 7, 7)]
    with pytest.raises(ValueError):
        trending.trending_titles(out, out, out, days=0)


def test_rows_are_not_shuffled_to_find_missing_titles(spark):
    titles = materialize(spark.range(50_000).selectExpr("CAST(id AS string) AS tconst"))
    rows = spark.createDataFrame([("7",), ("x",), (None,)], "titleId string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        checked = relational.check_references(rows, {"titleId": titles})
        assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()
        assert {(r.titleId, *r.missing) for r in checked.collect()} == {("7",), ("x", "titleId"), (None, "titleId")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
