"""TSV scans and CSV export: the text forms a reader and writer agree on."""

import os

import pytest

from marquee import session
from marquee.sources.tsv import scan_tsv


def _csv_field(v):
    if v is None:
        return ""
    if isinstance(v, int):
        return str(v)
    s = v.strip(" ")
    if s == "":
        return '""'
    if any(c in s for c in ',"\n\r'):
        s = s.replace('\\"', '\\\\"').replace('"', '\\"')
        return f'"{s}"'
    return s


def test_tsv_reader_cases(spark, tmp_path):
    # Made-up raw lines covering the null marker, bad numbers and quoting.
    text = "\n".join([
        "tconst\taverageRating\tnumVotes",
        "null\t\\N\t\\N",
        "empty\t\t",
        "badint\t7.5\tabc",
        "over\t7.5\t3000000000",
        "short\t7.5",
        "long\t7.5\t1\textra",
        "wrapped\t\"8.0\"\t1",
    ]) + "\n"
    path = tmp_path / "title.ratings.tsv"
    path.write_text(text, encoding="utf-8")
    got = {r.tconst: (r.averageRating, r.numVotes) for r in scan_tsv(spark, str(path), "title_ratings").collect()}
    assert got == {"null": (None, None), "empty": (None, None), "badint": (7.5, None), "over": (7.5, None),
                   "short": (7.5, None), "long": (7.5, 1), "wrapped": (8.0, 1)}


@pytest.mark.parametrize("keep_quotes,expected", [(False, ("Open quote\t1\tz", None)), (True, ('"Open quote', "1"))])
def test_unclosed_quote(spark, tmp_path, keep_quotes, expected):
    path = tmp_path / "title.crew.tsv"
    path.write_text('tconst\tdirectors\twriters\nopen\t"Open quote\t1\tz\n', encoding="utf-8")
    r = scan_tsv(spark, str(path), "title_crew", keep_quotes=keep_quotes).first()
    assert (r.directors, r.writers) == expected


def _write_tsv(df, path):
    (df.write.option("sep", "\t").option("header", True).option("nullValue", "\\N").option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_only_the_result_stays(spark, tmp_path):
    def make():
        inner = session.materialize_only(spark, lambda: session.materialize(spark.range(5)))
        made.extend([inner, session.materialize(inner.where("id > 1"))])
        return made[-1]

    made = []
    assert session.materialize_only(spark, make).count() == 3
    for table in made:
        with pytest.raises(Exception, match="exist"):
            table.count()

    def stopped():
        made.append(session.materialize(spark.range(5)))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        session.materialize_only(spark, stopped)
    with pytest.raises(Exception, match="exist"):
        made[-1].count()
    assert session.materialize(spark.range(2)).count() == 2
