"""Comma-separated list columns.

The catalog stores multi-valued fields (genres, directors, professions,
known-for titles) as comma-joined text.  Tokens are taken exactly as written:
no trimming, case kept, empty and repeated tokens kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(col) -> Column:
    """Comma string to array of tokens; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    # limit -1 keeps trailing empty tokens ("a," -> ["a", ""]).
    return F.split(c, ",", -1)


def distinct_tokens(col) -> Column:
    """The set of distinct tokens of a comma list, as an array (NULL list -> NULL)."""
    return F.array_distinct(split_list(col))
