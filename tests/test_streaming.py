"""Streaming jobs: split input, stop and restart, and compare with the batch answer."""

import re

import numpy as np
from pyspark.sql import functions as F

from marquee.plans.catalog_reports import genre_rating_stats
from marquee.streaming import jobs


def test_region_counts_survive_restart(spark, data_root, tmp_path):
    akas = spark.read.parquet(f"{data_root}/odd/title_akas.parquet")
    src = tmp_path / "feed"
    chunks = akas.randomSplit([1.0, 1.0, 1.0], seed=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(str(src / f"batch{i}"))
        # A new run over the grown feed resumes from the checkpoint and reads only new files.
        result = jobs.stream_region_title_count(spark, str(src) + "/*", out, ck)
    exp = akas.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("names"), F.countDistinct("titleId").alias("titles"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, exp.collect()))
    assert sorted(map(tuple, spark.read.parquet(f"{out}/regions").collect())) == sorted(map(tuple, exp.collect()))
    again = jobs.stream_region_title_count(spark, str(src) + "/*", out, ck)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, exp.collect()))


def test_genre_stats_in_small_batches(spark, data_root, tmp_path):
    ratings = spark.read.parquet(f"{data_root}/odd/title_ratings.parquet")
    basics = spark.read.parquet(f"{data_root}/odd/title_basics.parquet")
    folder = str(tmp_path / "ratings")
    for i, chunk in enumerate(ratings.randomSplit([1.0] * 4, seed=5)):
        chunk.write.parquet(f"{folder}/f{i}")
    got = jobs.stream_genre_rating_stats(spark, folder + "/*", basics, str(tmp_path / "o"), str(tmp_path / "c"),
                                         max_files_per_trigger=1)
    assert len(list((tmp_path / "o" / "changes").iterdir())) > 1
    exp = genre_rating_stats(basics, ratings, 10_000)
    a = sorted((g, round(v, 9) if v is not None else None, c, lo, hi) for g, v, c, lo, hi in got.collect())
    b = sorted((g, round(v, 9) if v is not None else None, c, lo, hi) for g, v, c, lo, hi in exp.collect())
    assert a == b


def test_hourly_arrivals_dedupe_across_batches(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/delivery_lines.parquet")
    folder = str(tmp_path / "lines")
    # Every row goes to two files, so each line arrives twice in different batches.
    lines.coalesce(1).write.parquet(f"{folder}/a")
    lines.coalesce(1).write.parquet(f"{folder}/b")
    got = jobs.stream_delivery_arrivals_hourly(spark, folder + "/*", str(tmp_path / "o"), str(tmp_path / "c"),
                                               max_files_per_trigger=1)
    assert len(list((tmp_path / "o" / "changes").iterdir())) > 1
    exp = (lines.select("path", "line_no", "received_at").distinct()
           .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600).alias("hour_start"),
                    F.substring_index(F.substring_index("path", "/", -1), "-", 1).alias("kind"))
           .agg(F.count(F.lit(1)).alias("lines")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_latest_ratings_match_python(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.01/delivery_lines.parquet")
    got = {r.tconst: tuple(r) for r in jobs.stream_latest_ratings(
        spark, jobs.as_glob(f"{data_root}/sf0.01/delivery_lines.parquet"), str(tmp_path / "o"), str(tmp_path / "c")).collect()}
    dec = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    best = {}
    for p, n, s, ts in lines.select("path", "line_no", "line", "received_at").collect():
        if "/title.ratings-" not in p or n <= 1:
            continue
        f = (s[:-1] if s.endswith("\r") else s).split("\t")
        if len(f) != 3 or not re.fullmatch(r"tt[0-9]+", f[0]):
            continue
        r_ok = f[1] in ("\\N", "") or dec.fullmatch(f[1])
        v_ok = f[2] in ("\\N", "") or (re.fullmatch(r"[+-]?[0-9]+", f[2]) and -2**31 <= int(f[2]) < 2**31)
        if not (r_ok and v_ok):
            continue
        date = re.search(r"/(\d{4}-\d{2}-\d{2})/", p).group(1)
        rating = float(np.float32(float(f[1]))) if f[1] not in ("\\N", "") else None
        votes = int(f[2]) if f[2] not in ("\\N", "") else None
        key = (date, ts, p, n)
        if f[0] not in best or key > best[f[0]][0]:
            best[f[0]] = (key, (f[0], rating, votes, date))
    exp = {k: v[1] for k, v in best.items()}
    assert {k: (v[0], v[1], v[2], v[3].isoformat()) for k, v in got.items()} == exp


def test_hourly_arrivals_count_very_late_lines(spark, tmp_path):
    # Made-up feed: a file ten days older than the one before it, then a copy of it.
    from marquee.streaming import jobs

    source = str(tmp_path / "feed")
    for day in ("2026-10-20", "2026-10-10", "2026-10-10"):
        rows = [(f"landing/{day}/title.ratings-0.tsv", n, "x") for n in range(1, 4)]
        spark.createDataFrame(rows, "path string, line_no bigint, line string").selectExpr(
            "*", f"timestamp'{day} 05:00:00' AS received_at").coalesce(1).write.mode("append").parquet(source)
    got = jobs.stream_delivery_arrivals_hourly(spark, source, str(tmp_path / "out"), str(tmp_path / "ck"), 1)
    assert sorted((str(r.hour_start)[:10], r.lines) for r in got.collect()) == [("2026-10-10", 3), ("2026-10-20", 3)]


def test_titles_meet_their_ratings_in_any_order(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.01/delivery_lines.parquet")
    whole = jobs.stream_match_titles_and_ratings(
        spark, jobs.as_glob(f"{data_root}/sf0.01/delivery_lines.parquet"), str(tmp_path / "o"), str(tmp_path / "c"))
    expected = sorted(map(tuple, whole.collect()))
    assert expected
    late_first = lines.orderBy(F.desc("received_at"))
    details = F.col("path").contains("title.basics")
    for i, part in enumerate([late_first.where(~details), late_first.where(details).limit(100), lines.where(details)]):
        part.coalesce(2).write.parquet(str(tmp_path / "feed" / str(i)))
        # Each run resumes from the checkpoint, one file at a time.
        found = jobs.stream_match_titles_and_ratings(
            spark, f"{tmp_path}/feed/*", str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == expected
