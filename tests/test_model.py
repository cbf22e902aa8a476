"""The rating model, judged on held-out titles: it learns a rating that depends on the
features, and on the catalogue tables it does no worse than predicting the mean."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.plans import model as rating_model
from marquee.plans.model import fit_rating_model, rating_labels, score_unrated, title_features
from marquee.schemas import TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from marquee.sources.tables import read_table


def _held_out_errors(features, labels, **params):
    labelled = features.join(labels, "tconst")
    held = F.pmod(F.xxhash64("tconst"), F.lit(5)) == 0
    train, test = labelled.where(~held), labelled.where(held)
    model = fit_rating_model(train.select(*features.columns), train.select("tconst", "label"), **params)
    mean = train.agg(F.avg("label")).first()[0]
    return model, model.transform(test).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline")).first()


def test_learns_a_rating_that_depends_on_features(spark):
    # made-up titles whose rating follows genre and runtime, plus noise
    rng = random.Random(3)
    basics, ratings, principals = [], [], []
    for i in range(3000):
        tid = f"tt{i:08d}"
        genre = rng.choice(["Drama", "Comedy", "Horror"])
        runtime = rng.randint(20, 180)
        basics.append((tid, rng.choice(["movie", "short"]), f"T{i}", f"T{i}", 0, str(rng.randint(1950, 2020)),
                       None, runtime, genre))
        rating = {"Drama": 7.5, "Comedy": 6.0, "Horror": 4.5}[genre] + runtime / 100 + rng.gauss(0, 0.2)
        ratings.append((tid, round(rating, 1), rng.randint(5, 500)))
        principals.append((tid, 1, f"nm{rng.randint(0, 400):08d}", "actor", None, None))
    features = title_features(spark.createDataFrame(basics, TITLE_BASICS),
                              spark.createDataFrame(principals, TITLE_PRINCIPALS)).cache()
    labels = rating_labels(spark.createDataFrame(ratings, TITLE_RATINGS))
    _, errors = _held_out_errors(features, labels)
    features.unpersist()
    assert errors["model"] < 0.5 * errors["baseline"]


def test_no_worse_than_the_mean_on_catalogue_tables(spark, sf001):
    features = title_features(read_table(spark, sf001, "title_basics"),
                              read_table(spark, sf001, "title_principals")).cache()
    labels = rating_labels(read_table(spark, sf001, "title_ratings"))
    model, errors = _held_out_errors(features, labels)
    assert errors["model"] <= 1.02 * errors["baseline"]
    unrated = score_unrated(model, features, labels)
    assert unrated.count() == features.join(labels, "tconst", "left_anti").count()
    assert unrated.where(F.col("predicted_rating").isNull()).count() == 0
    features.unpersist()


def test_fit_deals_its_rows_into_small_parts(spark, monkeypatch):
    class Learner:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    monkeypatch.setattr(rating_model, "rating_pipeline", lambda **params: Learner())
    monkeypatch.setattr(rating_model, "ROWS_PER_TASK", 10)
    features = spark.range(400).select(F.col("id").cast("string").alias("tconst"), F.array(F.lit("Drama")).alias("genre_list"))
    assert fit_rating_model(features, features.select("tconst", F.lit(5.0).alias("label"))) == (40, 400)
