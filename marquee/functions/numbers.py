"""Strict parsing of numbers held in text fields.

Delivered files are dirty: ``12a``, `` 7 ``, ``3000000000``.  A field counts as an
integer only if it is a plain signed decimal that fits in 32 bits; a rating only
if it is a plain decimal number.  Spark's own casts trim spaces and accept
exponents, so the shape is checked with a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strict_int(c: Column) -> Column:
    """Plain signed decimal within 32-bit range as int, else NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_float(c: Column) -> Column:
    """Plain decimal number as a 32-bit float, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float"))


def is_int_field(c: Column) -> Column:
    """True if the raw field is a null marker, empty, or a valid 32-bit integer."""
    return (c == r"\N") | (c == "") | strict_int(c).isNotNull()


def is_float_field(c: Column) -> Column:
    """True if the raw field is a null marker, empty, or a decimal number."""
    return (c == r"\N") | (c == "") | c.rlike(DECIMAL_PATTERN)
