"""Text keys that Spark's SQL functions cannot express.

Unicode NFKC normalization and full case folding (``ß`` -> ``ss``) have no
built-in Spark equivalent, so they run as Arrow-batched pandas UDFs: one Python
call per batch of thousands of rows, never per row.

The UDF bodies are built inside factory functions so that they are shipped to
the Python workers by value and need nothing but the standard library there.
"""

import re
import unicodedata

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def fold(text: str) -> str:
    """NFKC-normalize then fully case-fold one string."""
    return unicodedata.normalize("NFKC", text).casefold()


def _folded_udf():
    import unicodedata as ud

    def run(s):
        return s.map(lambda x: None if x is None else ud.normalize("NFKC", x).casefold())

    return F.pandas_udf(run, StringType())


def _normalized_name_udf():
    import re as _re
    import unicodedata as ud
    space = _re.compile(r"\s+")

    def run(s):
        return s.map(lambda x: None if x is None else space.sub(" ", ud.normalize("NFKC", x).casefold()).strip())

    return F.pandas_udf(run, StringType())


def _word_set_udf():
    import re as _re
    import unicodedata as ud
    word = _re.compile(r"[^\W_]+")

    def run(s):
        return s.map(lambda x: None if x is None else sorted(set(word.findall(ud.normalize("NFKC", x).casefold()))))

    return F.pandas_udf(run, ArrayType(StringType()))


def _string_list_udf():
    import json

    def names(x):
        try:
            found = json.loads(x)
        except (ValueError, RecursionError):
            return None
        if not isinstance(found, list) or not all(isinstance(name, str) for name in found):
            return None
        return [name.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for name in found]

    def run(s):
        return s.map(lambda x: None if x is None else names(x))

    return F.pandas_udf(run, ArrayType(StringType()))


# NFKC + full case folding; NULL stays NULL.
folded = _folded_udf()
# NFKC + case folding, trimmed, each run of white space collapsed to one space.
normalized_name = _normalized_name_udf()
# Distinct, sorted words (maximal runs of letters and digits) of the folded text.
word_set = _word_set_udf()
# The strings of a JSON list of strings, escapes decoded; NULL for any other text (Spark's own reader takes numbers and more).
string_list = _string_list_udf()

WORD_PATTERN = re.compile(r"[^\W_]+")
