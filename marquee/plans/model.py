"""Rating model: learn a title's average rating from its catalogue record and credits,
then score the valid titles that have no valid rating.

Features per title (one row per title id, built with joins and aggregations):
title type (one-hot), genres (multi-hot), start year, whether the run is open, runtime,
the adult flag, and from the credits the number of distinct people, cast and crew and the
mean number of titles each credited person has worked on.  The label is the title's mean
valid rating.  The learner is Spark ML's gradient-boosted trees, which trains by
distributed histogram aggregation, so nothing is collected on the driver beyond the
fitted trees and the genre vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import NULL_MARKER
from marquee.operators.cleaning import gather_by_key
from marquee.operators.versions import best_per_key
from marquee.plans.people import CAST_CATEGORIES, clean_principals
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.session import new_work_dir
from marquee.sources.parquet import publish
from marquee.sources.tables import read_table

NUMERIC = ["startYear", "runtimeMinutes", "open_run", "adult", "people", "cast", "crew", "crew_experience"]
ROWS_PER_TASK = 200_000


def title_features(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """One feature row per valid title id (its version with the latest start year wins)."""
    titles = best_per_key(clean_basics(basics, dedupe=True), ["tconst"],
                          ["startYear", "endYear", "runtimeMinutes", "titleType", "primaryTitle", "genres"],
                          carry=["isAdult"])
    genres = F.when(F.col("genres").isNull() | (F.col("genres") == NULL_MARKER), F.array().cast("array<string>")) \
        .otherwise(F.split("genres", ","))
    credits = clean_principals(principals.select("tconst", "nconst", "category"))
    cat = F.col("category")
    per_person_title = credits.groupBy("tconst", "nconst").agg(
        F.max(F.coalesce(cat.isin(*CAST_CATEGORIES), F.lit(False)).cast("int")).alias("_cast"),
        F.max((cat.isNotNull() & ~cat.isin(*CAST_CATEGORIES)).cast("int")).alias("_crew"))
    experience = per_person_title.groupBy("nconst").agg(F.count(F.lit(1)).alias("_titles"))
    per_title = (per_person_title.join(experience, "nconst", "inner").groupBy("tconst")
                 .agg(F.count(F.lit(1)).alias("people"), F.sum("_cast").alias("cast"),
                      F.sum("_crew").alias("crew"), F.avg("_titles").alias("crew_experience")))
    return (titles.join(per_title, "tconst", "left")
            .select("tconst", "titleType", "primaryTitle", genres.alias("genre_list"),
                    F.col("startYear").cast("double").alias("startYear"),
                    F.col("runtimeMinutes").cast("double").alias("runtimeMinutes"),
                    (F.col("endYear") == 2200).cast("double").alias("open_run"),
                    F.coalesce(F.col("isAdult").cast("double"), F.lit(0.0)).alias("adult"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                      for c in ("people", "cast", "crew", "crew_experience")]))


def rating_labels(ratings: DataFrame) -> DataFrame:
    return clean_ratings(ratings, dedupe=True).groupBy("tconst").agg(F.avg("averageRating").alias("label"))


def rating_pipeline(max_iter: int = 20, max_depth: int = 4, step_size: float = 0.1,
                    min_per_leaf: int = 50, row_share: float = 1.0, seed: int = 7,
                    genre_count: int = 1 << 18) -> Pipeline:
    """Feature stages and a conservatively regularised boosted-tree learner: shallow trees,
    a small step and large leaves keep it near the mean where the features say little.
    ``row_share`` is the part of the labelled rows that each tree sees, all by default;
    no more than the ``genre_count`` most frequent genres become features."""
    return Pipeline(stages=[
        StringIndexer(inputCol="titleType", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="_genre_vec", binary=True, minDF=1.0, vocabSize=genre_count),
        Imputer(inputCols=["runtimeMinutes"], outputCols=["_runtime"], strategy="median"),
        VectorAssembler(inputCols=["_type_vec", "_genre_vec", "_runtime"] + [c for c in NUMERIC
                                                                             if c != "runtimeMinutes"],
                        outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                     stepSize=step_size, minInstancesPerNode=min_per_leaf, subsamplingRate=row_share, seed=seed),
    ])


def fit_rating_model(features: DataFrame, labels: DataFrame, **params) -> PipelineModel:
    """Fit on the rated titles, with every genre as a feature.

    Every level of a tree goes over all rows, so they are dealt into parts that stay small: a task
    holds some hundred bytes of each of its rows.
    """
    genres = features.select(F.explode("genre_list")).distinct().count()
    rated = gather_by_key(features.join(labels, "tconst", "inner"), "tconst", ROWS_PER_TASK)
    return rating_pipeline(**{"genre_count": max(1, genres), **params}).fit(rated)


def score_unrated(model: PipelineModel, features: DataFrame, labels: DataFrame) -> DataFrame:
    unrated = features.join(labels.select("tconst"), "tconst", "left_anti")
    return model.transform(unrated).select("tconst", "titleType", "primaryTitle",
                                           F.col("prediction").alias("predicted_rating"))


def rating_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on rated valid titles and return predicted ratings of the unrated ones."""
    computed = title_features(read_table(spark, tables_dir, "title_basics"),
                              read_table(spark, tables_dir, "title_principals"))
    path = new_work_dir(spark, "title_features")
    publish(computed, path)  # the fit goes over the features several times
    features = spark.read.schema(computed.schema).parquet(path)
    labels = rating_labels(read_table(spark, tables_dir, "title_ratings"))
    model = fit_rating_model(features, labels)
    return score_unrated(model, features, labels)
