"""Learning a title's average rating from its type, year, runtime, genres and credits (Spark ML).

Features are built with DataFrame joins and aggregates; the model is a ridge
regression, or gradient-boosted trees on request, trained by Spark ML, so both
feature building and training are distributed.  Titles are split into training and held-out
sets by a hash of their id, so the split is stable across runs and data
growth.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.lists import split_list
from marquee.session import materialize

MOST_GENRES = 1 << 20  # different genre tokens that the model can tell apart
NUMERIC = ["year", "year_missing", "runtime", "runtime_missing", "cast_size", "directors", "writers", "is_adult"]


def rating_features(title_basics: DataFrame, title_ratings: DataFrame, title_principals: DataFrame,
                    title_crew: DataFrame) -> DataFrame:
    """One row per rated title with its label, split and raw features."""
    rated = title_ratings.where(F.col("averageRating").isNotNull()).select("tconst", F.col("averageRating").cast("double").alias("label"))
    cast_size = title_principals.groupBy("tconst").agg(F.countDistinct("nconst").alias("cast_size"))
    crew = title_crew.select("tconst", F.coalesce(F.size(split_list("directors")), F.lit(0)).alias("directors"),
                             F.coalesce(F.size(split_list("writers")), F.lit(0)).alias("writers"))
    rows = (title_basics.join(rated, "tconst", "inner").join(cast_size, "tconst", "left").join(crew, "tconst", "left"))
    return rows.select(
        "tconst", "label",
        F.when(F.abs(F.xxhash64("tconst")) % 5 == 0, "test").otherwise("train").alias("split"),
        F.coalesce("titleType", F.lit("unknown")).alias("type"),
        F.coalesce(split_list("genres"), F.array().cast("array<string>")).alias("genre_list"),
        F.coalesce("startYear", F.lit(0)).cast("double").alias("year"),
        F.col("startYear").isNull().cast("double").alias("year_missing"),
        F.coalesce(F.log1p("runtimeMinutes"), F.lit(0.0)).alias("runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("runtime_missing"),
        F.coalesce("cast_size", F.lit(0)).cast("double").alias("cast_size"),
        F.coalesce("directors", F.lit(0)).cast("double").alias("directors"),
        F.coalesce("writers", F.lit(0)).cast("double").alias("writers"),
        F.coalesce(F.col("isAdult") != 0, F.lit(False)).cast("double").alias("is_adult"),
    )


def rating_pipeline(kind: str = "gbt", max_iter: int = 40, max_depth: int = 3, seed: int = 7) -> Pipeline:
    """Feature encoding and a regressor: gradient-boosted trees ('gbt') or ridge regression ('linear').

    The ridge model is solved from the normal equations: one distributed pass
    aggregates the (features x features) Gram matrix, whose size depends only
    on the number of features, never on the number of titles.  Beyond 4,096
    features Spark solves it by iteration instead.
    """
    if kind == "linear":
        reg = LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                               solver="auto")
    else:
        reg = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                           stepSize=0.05, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0, vocabSize=MOST_GENRES),
        VectorAssembler(inputCols=["type_vec", "genre_vec", *NUMERIC], outputCol="features"),
        reg,
    ])


def rating_prediction_model(title_basics: DataFrame, title_ratings: DataFrame, title_principals: DataFrame,
                            title_crew: DataFrame, kind: str = "linear") -> DataFrame:
    """Train on the training split and predict every rated title.

    Output: tconst, split ('train' or 'test'), averageRating, prediction.  Raises ValueError when there
    are more different genre tokens than the model can tell apart.
    """
    feats = materialize(rating_features(title_basics, title_ratings, title_principals, title_crew), "rating_features")
    genres = feats.select(F.explode("genre_list").alias("genre")).distinct().count()
    if genres > MOST_GENRES:
        raise ValueError(f"{genres} different genre tokens, but at most {MOST_GENRES} can be told apart")
    model = rating_pipeline(kind).fit(feats.where(F.col("split") == "train"))
    return model.transform(feats).select("tconst", "split", F.col("label").alias("averageRating"), "prediction")


def run_rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog(spark, tables_dir)
    return rating_prediction_model(c.title_basics, c.title_ratings, c.title_principals, c.title_crew)
