"""Parsing the raw lines of delivered tab-separated files, entirely in Spark SQL expressions.

A delivery is stored one line per row (path, line_no, line, received_at).  The
rules follow what a typed TSV scan does with each line:

* one trailing carriage return is removed; line 1 of every file is its header;
* fields split at tabs and bind by position (missing -> NULL, extras dropped);
* a field wrapped in double quotes loses them; a field that opens a quote
  without closing it takes the rest of the line (tabs included) and every
  later column is NULL;
* ``\\N`` or an empty unquoted field is NULL; other text is kept verbatim;
* integers must be plain signed decimals within 32 bits, ratings plain
  decimal numbers, else the field is NULL (the row is kept).

Everything is a column expression, so parsing runs inside whole-stage codegen
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType

from marquee import schemas
from marquee.functions.numbers import is_float_field, is_int_field, strict_float, strict_int

# A clean catalog key: 'tt' or 'nm' followed by digits.
KEY_PATTERN = r"^(tt|nm)[0-9]+\z"
DATE_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def file_kind(path: Column) -> Column:
    """The file name before its first dash, e.g. 'title.ratings'."""
    return F.substring_index(F.substring_index(path, "/", -1), "-", 1)


def delivery_date(path: Column) -> Column:
    """The YYYY-MM-DD folder of the path, as a date (NULL if absent)."""
    d = F.regexp_extract(path, DATE_PATTERN, 1)
    return F.when(d != "", F.to_date(d))


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """All tab-separated fields of a cleaned line, as written."""
    return F.split(clean_line(line), "\t", -1)


def _unclosed(x: Column) -> Column:
    return x.startswith('"') & ~((F.length(x) >= 2) & x.endswith('"'))


def first_unclosed(fields: Column) -> Column:
    """0-based index of the first field opening a quote it does not close, or NULL."""
    idx = F.transform(fields, lambda x, i: F.when(_unclosed(x), i))
    return F.array_min(F.filter(idx, lambda i: i.isNotNull()))


def field_value(fields: Column, opened: Column, j: int) -> Column:
    """Text value of column j (0-based) under the quoting and null rules."""
    raw = F.try_element_at(fields, F.lit(j + 1))
    wrapped = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    unquoted = F.when(wrapped, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    rest = F.substring(F.concat_ws("\t", F.slice(fields, j + 1, F.greatest(F.size(fields) - j, F.lit(1)))), 2, 1 << 30)
    plain = F.when((unquoted == r"\N") | (raw == ""), F.lit(None)).otherwise(unquoted)
    return (
        F.when(opened.isNotNull() & (opened < j), F.lit(None).cast("string"))
        .when(opened.isNotNull() & (opened == j), F.when(rest != r"\N", rest))
        .otherwise(plain)
    )


def parse_lines(delivery_lines: DataFrame, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one catalog table from its delivered files, with path and line_no.

    Header lines and empty lines are skipped; every other line gives one row,
    repeated lines included.  ``carry`` names input columns to keep as well.
    """
    schema = schemas.TABLES[table]
    kind = schemas.FILE_KINDS[table]
    lines = delivery_lines.where((file_kind(F.col("path")) == kind) & (F.col("line_no") > 1)).select(
        "path", "line_no", *carry, raw_fields(F.col("line")).alias("_f"))
    lines = lines.where(~((F.size("_f") == 1) & (F.col("_f")[0] == "")))
    lines = lines.withColumn("_o", first_unclosed(F.col("_f")))
    cols = []
    for j, field in enumerate(schema.fields):
        v = field_value(F.col("_f"), F.col("_o"), j)
        if isinstance(field.dataType, IntegerType):
            v = strict_int(v)
        elif isinstance(field.dataType, FloatType):
            v = strict_float(v)
        cols.append(v.alias(field.name))
    return lines.select("path", "line_no", *carry, *cols)


def _int_positions(table: str) -> list[int]:
    return [i for i, f in enumerate(schemas.TABLES[table].fields) if isinstance(f.dataType, IntegerType)]


def _float_positions(table: str) -> list[int]:
    return [i for i, f in enumerate(schemas.TABLES[table].fields) if isinstance(f.dataType, FloatType)]


def rejection_reason(kind: Column, line: Column) -> Column:
    """Why a data line is malformed, or NULL if it is well-formed.

    Checks in order: 'empty', 'field_count', 'unclosed_quote', 'bad_key',
    'bad_int', 'bad_float'.  Field checks look at the raw field text.
    """
    fields = raw_fields(line)
    counts = F.create_map(*[x for t, s in schemas.TABLES.items() for x in (F.lit(schemas.FILE_KINDS[t]), F.lit(len(s)))])
    expected = counts[kind]

    def per_kind(check):
        expr = F.lit(False)
        for t in schemas.TABLES:
            expr = F.when(kind == schemas.FILE_KINDS[t], check(t)).otherwise(expr)
        return expr

    def bad_ints(t):
        return F.lit(False) if not _int_positions(t) else ~F.aggregate(
            F.array(*[is_int_field(fields[i]) for i in _int_positions(t)]), F.lit(True), lambda a, b: a & b)

    def bad_floats(t):
        return F.lit(False) if not _float_positions(t) else ~F.aggregate(
            F.array(*[is_float_field(fields[i]) for i in _float_positions(t)]), F.lit(True), lambda a, b: a & b)

    key = fields[0]
    return (
        F.when(clean_line(line) == "", "empty")
        .when(expected.isNull() | (F.size(fields) != expected), "field_count")
        .when(F.exists(fields, _unclosed), "unclosed_quote")
        .when((key == "") | (key == r"\N") | ~key.rlike(KEY_PATTERN), "bad_key")
        .when(per_kind(bad_ints), "bad_int")
        .when(per_kind(bad_floats), "bad_float")
    )


def well_formed_updates(delivery_lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Parsed rows of well-formed data lines of one table, and the rejected lines.

    Repeated rows (same path and line_no) are taken once.
    """
    kind = schemas.FILE_KINDS[table]
    lines = (delivery_lines.where((file_kind(F.col("path")) == kind) & (F.col("line_no") > 1))
             .dropDuplicates(["path", "line_no"])
             .withColumn("_reason", rejection_reason(F.lit(kind), F.col("line"))))
    good = parse_lines(lines.where(F.col("_reason").isNull()), table, carry=("received_at",))
    good = good.withColumn("delivery_date", delivery_date(F.col("path")))
    bad = lines.where(F.col("_reason").isNotNull()).select("path", "line_no", F.col("_reason").alias("reason"))
    return good, bad
