"""Delivered-line parsing, quarantine, upserts and ingest against plain-Python versions of the rules."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import deliveries as dl
from marquee.sources.deliveries import parse_lines

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
KEY = re.compile(r"(tt|nm)[0-9]+")


def _int(v):
    if v is None or not INT.fullmatch(v):
        return None
    x = int(v)
    return x if -2**31 <= x < 2**31 else None


def _float(v):
    return float(np.float32(float(v))) if v is not None and DEC.fullmatch(v) else None


def py_parse(line, fields_spec):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    out, opened = [], False
    for j, f in enumerate(fields_spec):
        if opened or j >= len(fields):
            v = None
        else:
            raw = fields[j]
            if raw.startswith('"') and not (len(raw) >= 2 and raw.endswith('"')):
                opened = True
                rest = "\t".join(fields[j:])[1:]
                v = None if rest == "\\N" else rest
            else:
                unq = raw[1:-1] if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"' else raw
                v = None if unq == "\\N" or raw == "" else unq
        t = f.dataType.simpleString()
        out.append(_int(v) if t == "int" else _float(v) if t == "float" else v)
    return tuple(out)


def py_reason(kind, line):
    table = schemas.KIND_TABLES.get(kind)
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty"
    f = line.split("\t")
    if table is None or len(f) != len(schemas.TABLES[table]):
        return "field_count"
    if any(x.startswith('"') and not (len(x) >= 2 and x.endswith('"')) for x in f):
        return "unclosed_quote"
    if not KEY.fullmatch(f[0]):
        return "bad_key"
    types = [x.dataType.simpleString() for x in schemas.TABLES[table].fields]
    for x, t in zip(f, types):
        if t == "int" and not (x in ("\\N", "") or _int(x) is not None):
            return "bad_int"
    for x, t in zip(f, types):
        if t == "float" and not (x in ("\\N", "") or DEC.fullmatch(x)):
            return "bad_float"
    return None


def kind_of(path):
    return path.rsplit("/", 1)[-1].split("-", 1)[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/delivery_lines.parquet")


@pytest.fixture(scope="module")
def raw(lines):
    return [tuple(r) for r in lines.select("path", "line_no", "line", "received_at").collect()]


@pytest.mark.parametrize("table", list(schemas.TABLES))
def test_parse_matches_python(lines, raw, table):
    kind = schemas.FILE_KINDS[table]
    spec = schemas.TABLES[table].fields
    exp = sorted(((p, n) + py_parse(s, spec) for p, n, s, _ in raw
                  if kind_of(p) == kind and n > 1 and s.rstrip("\r") != "" and not (s == "\r")), key=str)
    got = sorted((tuple(r) for r in parse_lines(lines, table).collect()), key=str)
    assert got == exp


def test_quarantine_matches_python(lines, raw):
    exp = {}
    for p, n, s, _ in raw:
        if n > 1:
            r = py_reason(kind_of(p), s)
            exp[(p, n)] = (kind_of(p), "bad" if r else "ok", r)
    got = {(r.path, r.line_no): (r.kind, r.status, r.reason)
           for r in dl.classify_delivery_lines(lines).collect()}
    assert got == exp


def test_upsert_matches_python(spark, data_root, lines, raw):
    base = spark.read.parquet(f"{data_root}/sf0.01/title_ratings.parquet")
    merged, bad = dl.upsert_from_deliveries(base, lines, "title_ratings")
    best = {}
    for p, n, s, ts in set(raw):
        if kind_of(p) != "title.ratings" or n <= 1 or py_reason(kind_of(p), s):
            continue
        vals = py_parse(s, schemas.TITLE_RATINGS.fields)
        rank = (re.search(r"/(\d{4}-\d{2}-\d{2})/", p).group(1), ts, p, n)
        if vals[0] not in best or rank > best[vals[0]][0]:
            best[vals[0]] = (rank, vals)
    exp = {k: v[1] + ("delivery",) for k, v in best.items()}
    for r in base.collect():
        if r.tconst not in exp:
            exp[r.tconst] = (r.tconst, r.averageRating, r.numVotes, "base")
    got = {r.tconst: tuple(r) for r in merged.collect()}
    assert got == exp
    rejected = {(p, n) for p, n, s, _ in raw if kind_of(p) == "title.ratings" and n > 1 and py_reason(kind_of(p), s)}
    assert bad.count() == len(rejected)


def test_ingest_survives_stops(spark, lines, tmp_path):
    state = str(tmp_path / "ingest")
    runs = 0
    while dl.ingest_deliveries(lines, state, slice_hours=24, max_slices=3):
        runs += 1
    assert runs > 1
    staged = dl.staged_lines(spark, state)
    assert staged.count() == staged.select("path", "line_no").distinct().count()
    exp = (lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("path", "line_no", "line").distinct())
    assert staged.select("path", "line_no", "line").exceptAll(exp).count() == 0
    assert exp.exceptAll(staged.select("path", "line_no", "line")).count() == 0
    # An interrupted slice (written but never committed) is redone, never doubled.
    assert dl.ingest_deliveries(lines, state) == 0


def test_late_files(spark):
    ts = datetime.datetime
    # Made-up delivery rows: file b (date 10-03) arrives before file a (date 10-02).
    rows = [("landing/2026-10-02/title.crew-000001.tsv", 1, "x", ts(2026, 10, 4, 1)),
            ("landing/2026-10-03/title.crew-000002.tsv", 1, "x", ts(2026, 10, 3, 5)),
            ("landing/2026-10-05/title.crew-000003.tsv", 1, "x", ts(2026, 10, 5, 2)),
            ("landing/2026-10-05/name.basics-000001.tsv", 1, "x", ts(2026, 10, 8, 0))]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string, received_at timestamp")
    got = {r.path: (r.hours_late, r.overtaken) for r in dl.late_delivery_files(df).collect()}
    assert got == {"landing/2026-10-02/title.crew-000001.tsv": (49.0, True),
                   "landing/2026-10-05/name.basics-000001.tsv": (72.0, False)}


@pytest.mark.parametrize("table", ["title_basics", "name_basics", "title_principals"])
def test_change_history_matches_python(spark, data_root, lines, raw, table):
    base = spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet")
    schema = schemas.TABLES[table]
    names = schema.fieldNames()
    kind = schemas.FILE_KINDS[table]
    nkey = 2 if table == "title_principals" else 1

    def key_of(row):
        return tuple(row[:1]) + ((row[1],) if nkey == 2 else ())

    versions = {}
    for r in set(tuple(r) for r in base.collect()):
        versions.setdefault(key_of(r), []).append(((0,), r))
    for p, n, s, ts in set(raw):
        if kind_of(p) != kind or n <= 1 or py_reason(kind_of(p), s):
            continue
        vals = py_parse(s, schema.fields)
        date = re.search(r"/(\d{4}-\d{2}-\d{2})/", p).group(1)
        versions.setdefault(key_of(vals), []).append(((1, date, ts, p, n), vals))
    exp = {}
    fields = [i for i in range(len(names)) if i not in ((0, 1) if nkey == 2 else (0,))]
    for key, vs in versions.items():
        vs.sort(key=lambda v: v[0])
        for i, (rank, vals) in enumerate(vs):
            if rank[0] == 0:
                continue
            if i == 0:
                exp[key + (rank[3], rank[4])] = (True, [])
            else:
                prev = vs[i - 1][1]
                exp[key + (rank[3], rank[4])] = (False, [names[j] for j in fields if vals[j] != prev[j]])
    got = {tuple(r[:nkey]) + (r.path, r.line_no): (r.is_new, list(r.changed_fields))
           for r in dl.change_history(base, lines, table).collect()}
    assert got == exp


def test_quarantine_writes_staging_and_quarantine_once(spark, lines, tmp_path):
    out = str(tmp_path / "q")
    got = dl.quarantine_delivery_lines(lines, out)
    exp = dl.classify_delivery_lines(lines).select("path", "line_no", "kind", "status", "reason")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    staging = spark.read.parquet(f"{out}/status=ok")
    assert staging.count() == exp.where("status = 'ok'").count()
    assert spark.read.parquet(f"{out}/status=bad").where("reason IS NULL").count() == 0


def test_ingest_takes_lines_that_join_a_committed_day(spark, tmp_path):
    # Made-up lines of one arrival day; three of them turn up after the day was committed.
    rows = [("landing/2026-10-01/title.ratings-0.tsv", n, f"tt{n}\t1.0\t1") for n in range(2, 8)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string").withColumn(
        "received_at", F.lit("2026-10-02 03:00:00").cast("timestamp"))
    state = str(tmp_path / "ingest")
    assert dl.ingest_deliveries(lines.where("line_no < 5"), state) == 1
    # A run that stops between writing and committing leaves a folder that nobody reads.
    lines.write.parquet(f"{state}/staging/attempt=stopped/slice=1")
    assert dl.ingest_deliveries(lines, state) == 1
    assert dl.ingest_deliveries(lines, state) == 0
    assert sorted(r.line_no for r in dl.staged_lines(spark, state).collect()) == list(range(2, 8))


def test_only_one_carriage_return_is_removed(spark):
    # Made-up ratings lines ending in one and in two carriage returns.
    rows = [("landing/2026-10-01/title.ratings-0.tsv", n, f"tt{n}\t1.0\t1" + "\r" * (n - 1)) for n in (2, 3)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string").withColumn(
        "received_at", F.lit("2026-10-02 03:00:00").cast("timestamp"))
    good, _ = dl.well_formed_updates(lines, "title_ratings")
    assert [r.tconst for r in good.collect()] == ["tt2"]
