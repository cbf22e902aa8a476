"""Titles that stand for the same work, folded into one entry.

Two titles are the same work when they agree in normalised name, start year and type and have
a credited person in common.  The person is made part of the key: titles that share a key are
linked to the key's first title, so a group of n copies gives n links and no pairs, and a
person credited on a great many titles meets only those of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalise_text
from marquee.operators.graph import link_components
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.session import new_work_dir
from marquee.sources.tables import read_table


def duplicate_links(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct (``a``, ``b``) of titles that share a key, ``b`` being the first title of the key."""
    names = basics.select(normalise_text("primaryTitle").alias("name"), "startYear", "titleType", "tconst").distinct()
    credits = principals.select("tconst", "nconst").where("nconst IS NOT NULL").distinct()
    keyed = names.join(credits, "tconst").select(
        "tconst", F.sha2(F.to_json(F.struct("name", "startYear", "titleType", "nconst")), 256).alias("key"))
    firsts = (keyed.groupBy("key").agg(F.min("tconst").alias("b"), F.max("tconst").alias("last"))
              .where("b != last").drop("last"))
    return keyed.join(firsts, "key").where("tconst != b").select(F.col("tconst").alias("a"), "b").distinct()


def merge_duplicate_titles(basics: DataFrame, principals: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per work: its smallest title id, all its ids, and their ratings combined.

    Duplicates of duplicates belong together over any number of steps.  Every valid title is
    in exactly one work, alone if it has no duplicate; votes and rating are NULL where none of
    its titles is rated.  Repeated rows change nothing.
    """
    valid = clean_basics(basics)
    links = duplicate_links(valid, principals)
    path = new_work_dir(links.sparkSession, "duplicate_links")
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    works = link_components(links).select(F.col("node").alias("tconst"), F.col("component").alias("work"))
    rated = clean_ratings(ratings, dedupe=True).groupBy("tconst").agg(
        F.sum("numVotes").alias("votes"), F.sum(F.col("averageRating") * F.col("numVotes")).alias("stars"))
    titles = (valid.select("tconst").distinct().join(works, "tconst", "left").join(rated, "tconst", "left")
              .withColumn("work_id", F.coalesce("work", "tconst")))
    return titles.groupBy("work_id").agg(
        F.sort_array(F.collect_list("tconst")).alias("tconsts"), F.sum("votes").alias("votes"),
        (F.sum("stars") / F.sum("votes")).alias("weighted_rating"))


def merge_duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_titles(*(read_table(spark, tables_dir, t) for t in ("title_basics", "title_principals", "title_ratings")))
