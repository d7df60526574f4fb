"""How much each person moves the ratings of their titles, given who else is on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.graph import GroupSums
from marquee.session import materialize, materialize_by


def person_rating_effects(title_ratings: DataFrame, title_principals: DataFrame, name_basics: DataFrame, penalty: float = 10.0,
                          max_steps: int = 500) -> DataFrame:
    """One effect per person, so that the effects of a title's people add up to its rating's distance from the mean.

    The effects make the squared misses plus ``penalty`` times the squared effects smallest (ridge regression with a
    column per person).  The equations are solved by conjugate gradients (Hestenes and Stiefel, 1952) on the credits
    themselves: a step adds values up per title and back per person, so pairs of people are never formed, and numbers
    of all people never meet in one place.  What is left unsolved, divided by ``penalty``, bounds the error of every
    effect; the solver stops at 0.000001 and raises RuntimeError if ``max_steps`` do not suffice.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    rated = title_ratings.where("averageRating IS NOT NULL").select("tconst", F.col("averageRating").cast("double").alias("rating"))
    credits = materialize(title_principals.select("tconst", "nconst").distinct().join(rated, "tconst"), "effects")
    mean = credits.select("tconst", "rating").distinct().agg(F.avg("rating")).first()[0] or 0.0

    sums = GroupSums(credits.where("nconst IS NOT NULL").select(F.col("nconst").alias("node"), F.col("tconst").alias("via")))
    state = credits.where("nconst IS NOT NULL").groupBy(F.col("nconst").alias("node")).agg(F.count(F.lit(1)).alias("titles"), F.avg("rating").alias("mean_rating")).withColumns({
        "scale": F.col("titles") + F.lit(penalty), "effect": F.lit(0.0), "rest": F.col("titles") * (F.col("mean_rating") - mean)})
    state = materialize_by(state.withColumn("way", F.col("rest") / F.col("scale")), "node", "effects")
    for _ in range(max_steps):
        parts = sums.of_members(state, "way").groupBy("node").agg(F.sum("part").alias("part"))
        seen = Observation()
        state = materialize_by(state.join(parts, "node").withColumn("image", F.col("part") + penalty * F.col("way")).drop("part").observe(
            seen, F.sum(F.col("rest") ** 2).alias("left"), F.sum(F.col("way") * F.col("image")).alias("bend"),
            F.sum(F.col("rest") ** 2 / F.col("scale")).alias("now"), F.sum(F.col("rest") * F.col("image") / F.col("scale")).alias("mixed"),
            F.sum(F.col("image") ** 2 / F.col("scale")).alias("square")), "node", "effects")
        m = seen.get
        if (m["left"] or 0.0) ** 0.5 <= penalty * 1e-6:
            return state.withColumnRenamed("node", "nconst").join(name_basics.select("nconst", "primaryName"), "nconst", "left").select(
                "nconst", "primaryName", "titles", "mean_rating", "effect")
        length = m["now"] / m["bend"]
        turn = 1 - (2 * length * m["mixed"] - length**2 * m["square"]) / m["now"]
        state = state.withColumns({"effect": F.col("effect") + length * F.col("way"), "rest": F.col("rest") - length * F.col("image")})
        state = state.withColumn("way", F.col("rest") / F.col("scale") + turn * F.col("way")).drop("image")
    raise RuntimeError(f"the effects were not found in {max_steps} steps")


def run_person_rating_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return person_rating_effects(c.title_ratings, c.title_principals, c.name_basics)
