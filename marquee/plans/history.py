"""Rating history from weekly snapshots: versions, intervals, alerts, as-of reads and merges.

Snapshots arrive late, are restated and are repeated.  A snapshot row is *valid* when both
measures are positive.  For each (title, week) the chosen version is the valid row loaded
last, ties going to more votes and then the higher rating.  Choosing is an aggregation
over ``max(struct(...))`` (see :mod:`marquee.operators.versions`), never a sort of a
title's whole history.  Per-title windows are used only after the data has been reduced to
one row per title and week, so a title's window holds at most one row per calendar week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.versions import best_per_key
from marquee.plans.sql_text import with_cleaned
from marquee.plans.titles import clean_ratings
from marquee.schemas import TITLE_RATINGS
from marquee.session import new_work_dir
from marquee.sources.parquet import publish_version, read_version
from marquee.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
KEY = ["tconst", "snapshot_ts"]
MERGED_RATINGS = T.StructType(TITLE_RATINGS.fields + [
    T.StructField("snapshot_ts", T.TimestampType(), True), T.StructField("loaded_at", T.TimestampType(), True)])


def is_valid(rating: str = "averageRating", votes: str = "numVotes") -> Column:
    return (F.col(rating) > 0) & (F.col(votes) > 0)


def current_snapshot_versions(updates: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """One chosen valid version per (tconst, snapshot_ts), with restatement and copy counts.

    Exact copies are counted first with a map-side combined aggregate, so even a row
    repeated a great many times crosses the shuffle once per task.  The distinct rows are
    then clustered by (tconst, snapshot_ts), or by the coarser ``cluster_by``, and reduced
    per key without another shuffle.  Jobs that go on to window per title cluster by
    ``tconst`` so that the window reuses the same partitioning.
    """
    cols = ["tconst", "snapshot_ts", "averageRating", "numVotes", "loaded_at"]
    per_row = (updates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .repartition(*[F.col(c) for c in (cluster_by or KEY)])
               .withColumn("_valid", is_valid()))
    chosen = F.max(F.when(F.col("_valid"), F.struct("loaded_at", "numVotes", "averageRating")))
    per_key = per_row.groupBy(*KEY).agg(chosen.alias("_best"),
                                        F.count_if("_valid").alias("versions"),
                                        F.sum("_n").cast("long").alias("copies"))
    return per_key.where(F.col("_best").isNotNull()).select(
        "tconst", "snapshot_ts", "_best.averageRating", "_best.numVotes", "_best.loaded_at", "versions", "copies")


def rating_history_intervals(updates: DataFrame) -> DataFrame:
    versions = current_snapshot_versions(updates, cluster_by=["tconst"])
    w = Window.partitionBy("tconst").orderBy("snapshot_ts")
    return versions.select("tconst", F.col("snapshot_ts").alias("valid_from"),
                           F.lead("snapshot_ts").over(w).alias("valid_to"), "averageRating", "numVotes")


def rating_change_alerts(updates: DataFrame, threshold: float = 1.0) -> DataFrame:
    versions = current_snapshot_versions(updates, cluster_by=["tconst"])
    w = Window.partitionBy("tconst").orderBy("snapshot_ts")
    moved = versions.select("tconst", "snapshot_ts", F.lag("averageRating").over(w).alias("previous_rating"),
                            "averageRating")
    moved = moved.withColumn("change", F.round(F.col("averageRating") - F.col("previous_rating"), 1))
    return moved.where(F.col("previous_rating").isNotNull() & (F.abs("change") >= threshold))


def ratings_as_of(updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each title's rating as known at ``as_of``: rows loaded and dated no later than it."""
    instant = F.lit(as_of.astimezone(dt.timezone.utc)) if as_of.tzinfo else F.lit(as_of)
    known = updates.where((F.col("loaded_at") <= instant) & (F.col("snapshot_ts") <= instant))
    best = best_per_key(known, ["tconst"], ["snapshot_ts", "loaded_at", "numVotes", "averageRating"],
                        where=is_valid())
    return best.select("tconst", "averageRating", "numVotes", "snapshot_ts")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per title, the chosen version of its newest snapshot week."""
    versions = current_snapshot_versions(updates)
    return best_per_key(versions, ["tconst"], ["snapshot_ts", "loaded_at", "numVotes", "averageRating"])


def merge_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per title the row of the greatest snapshot week wins, and within a week the
    one loaded last; rows without a week (the base ratings) lose to any update and compete
    among themselves by votes, then rating.  Written as a union and one aggregation, so applying the same updates again
    returns the same table."""
    columns = MERGED_RATINGS.fieldNames()
    rows = current.select(*columns).unionByName(updates.select(*columns))
    return best_per_key(rows, ["tconst"], ["snapshot_ts", "loaded_at", "numVotes", "averageRating"]).select(*columns)


def base_ratings(ratings: DataFrame) -> DataFrame:
    no_time = F.lit(None).cast("timestamp")
    return clean_ratings(ratings, dedupe=True).withColumns({"snapshot_ts": no_time, "loaded_at": no_time})


def merge_into_table(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to the published ratings table at ``table_path``.

    The merged rows become its next version, so a merge that stops changes nothing.
    """
    publish_version(merge_ratings(read_version(spark, table_path, MERGED_RATINGS), updates), table_path)
    return read_version(spark, table_path, MERGED_RATINGS).drop("loaded_at")


# ---------------------------------------------------------------------------------------
# Jobs


def _updates(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "rating_updates")


def current_snapshot_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_snapshot_versions(_updates(spark, tables_dir))


def rating_history_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_history_intervals(_updates(spark, tables_dir))


def rating_change_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_change_alerts(_updates(spark, tables_dir))


def ratings_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_as_of(_updates(spark, tables_dir))


def merge_rating_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the base ratings table, then merge the newest weekly versions into it."""
    table = f"{new_work_dir(spark, 'published_ratings')}/ratings"
    publish_version(base_ratings(read_table(spark, tables_dir, "title_ratings")), table)
    return merge_into_table(spark, table, latest_updates(_updates(spark, tables_dir)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

CURRENT_SNAPSHOT_VERSIONS_SQL = with_cleaned("""
SELECT v.tconst, v.snapshot_ts, v.averageRating, v.numVotes, v.loaded_at,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_updates u
                              WHERE u.tconst = v.tconst AND u.snapshot_ts = v.snapshot_ts
                                AND u.averageRating > 0 AND u.numVotes > 0)) AS versions,
       (SELECT count(*) FROM rating_updates u WHERE u.tconst = v.tconst AND u.snapshot_ts = v.snapshot_ts) AS copies
FROM snapshot_versions v""")
RATING_HISTORY_INTERVALS_SQL = with_cleaned("""
SELECT tconst, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER (PARTITION BY tconst ORDER BY snapshot_ts) AS valid_to, averageRating, numVotes
FROM snapshot_versions""")
RATING_CHANGE_ALERTS_SQL = with_cleaned("""
SELECT tconst, snapshot_ts, previous_rating, averageRating, change FROM (
  SELECT tconst, snapshot_ts, averageRating,
         lag(averageRating) OVER (PARTITION BY tconst ORDER BY snapshot_ts) AS previous_rating,
         round(averageRating - lag(averageRating) OVER (PARTITION BY tconst ORDER BY snapshot_ts), 1) AS change
  FROM snapshot_versions)
WHERE previous_rating IS NOT NULL AND abs(change) >= 1.0""")
_LATEST_VALID = """
SELECT tconst, averageRating, numVotes, snapshot_ts{extra} FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst
                               ORDER BY snapshot_ts DESC, loaded_at DESC, numVotes DESC, averageRating DESC) AS rn
  FROM rating_updates WHERE averageRating > 0 AND numVotes > 0{where}) WHERE rn = 1"""
RATINGS_AS_OF_SQL = with_cleaned(_LATEST_VALID.format(
    extra="", where=" AND loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
                    "AND snapshot_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'"))
LATEST_VALID_RATINGS_SQL = with_cleaned(_LATEST_VALID.format(extra=", loaded_at", where=""))
MERGE_RATING_UPDATES_SQL = with_cleaned("""
SELECT tconst, averageRating, numVotes, snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst
                               ORDER BY snapshot_ts DESC NULLS LAST, numVotes DESC, averageRating DESC) AS rn
  FROM (SELECT tconst, averageRating, numVotes, CAST(NULL AS TIMESTAMPTZ) AS snapshot_ts FROM clean_ratings_deduped
        UNION ALL SELECT tconst, averageRating, numVotes, snapshot_ts FROM snapshot_versions))
WHERE rn = 1""")
WEEKLY_ARRIVALS_SQL = """
SELECT snapshot_ts, count(*) AS rows, count(DISTINCT tconst) AS titles,
       count(*) FILTER (WHERE epoch(loaded_at) - epoch(snapshot_ts) >= 7 * 86400) AS late_rows
FROM rating_updates GROUP BY snapshot_ts"""
