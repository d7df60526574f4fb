"""marquee: Spark-native analytics over a film and television catalog.

The catalog is seven typed tables (titles, localized names, ratings, episodes,
credits, crew and people) plus the raw lines of incoming tab-separated
deliveries.  Every report is a pure function from DataFrames to a DataFrame,
built from Spark's own operators so that Catalyst can prune, push down and
plan it for any cluster size.
"""

from marquee.catalog import Catalog

__all__ = ["Catalog"]
