"""The weekly chart: the best titles of every snapshot week by vote-adjusted rating.

A title's rating stays in force until its next snapshot, so listing every title in every week
would grow with titles times weeks.  Instead each stretch of weeks with one rating is cut into
aligned blocks of 1, 2, 4, ... weeks, at most two of each length.  Within a block a score moves
only with the mean rating of all titles, between bounds that are known.  A stretch whose upper
bound lies below the lower bounds of enough others can be charted in no week of its block; only
the rest, a few more than the chart has places, are ranked week by week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.plans.history import current_snapshot_versions
from marquee.plans.sql_text import with_cleaned
from marquee.plans.titles import clean_basics
from marquee.session import new_work_dir
from marquee.sources.tables import read_table

PLACES = 250
#: The mean rating of all titles counts as so many votes for each title.
PRIOR_VOTES = 1000
#: Block lengths up to 2 ** 12 weeks, close to 80 years; longer stretches take several such blocks.
LEVELS = 12

# Blocks of 2 ** level weeks that lie in [first, until) while the block twice as long does not:
# below the top level these can only be the first and the last of their length.
_BLOCKS = f"""explode(flatten(transform(sequence(0, {LEVELS}), level -> transform(filter(
    if(level = {LEVELS}, sequence(shiftright(first + shiftleft(1, level) - 1, level), shiftright(until, level)),
       array_distinct(array(shiftright(first + shiftleft(1, level) - 1, level), shiftright(until, level) - 1))),
    block -> shiftleft(block, level) >= first AND shiftleft(block + 1, level) <= until AND (level = {LEVELS}
        OR shiftleft(shiftright(block, 1), level + 1) < first
        OR shiftleft(shiftright(block, 1) + 1, level + 1) > until)),
    block -> struct(level, block)))))"""


def _score(mean: Column) -> Column:
    votes = F.col("numVotes")
    return F.round((votes * F.col("averageRating") + PRIOR_VOTES * mean) / (votes + PRIOR_VOTES), 6)


def _stretches(updates: DataFrame, basics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches of weeks with one rating, by week number, and each week's mean rating in force."""
    spark, path = updates.sparkSession, new_work_dir(updates.sparkSession, "weekly_chart")
    versions = current_snapshot_versions(updates.where("snapshot_ts IS NOT NULL"), cluster_by=["tconst"])
    own = Window.partitionBy("tconst").orderBy("snapshot_ts")
    titles = clean_basics(basics).select("tconst", F.lit(True).alias("valid")).distinct()
    exact = F.col("averageRating").cast("decimal(20,10)")
    changes = versions.select(
        "tconst", "snapshot_ts", "averageRating", "numVotes", F.lead("snapshot_ts").over(own).alias("next_ts"),
        F.when(F.lag("snapshot_ts").over(own).isNull(), 1).otherwise(0).alias("new"),
        (exact - F.coalesce(F.lag(exact).over(own), F.lit(0))).alias("moved")).join(titles, "tconst", "left")
    changes.write.parquet(f"{path}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{path}/changes")
    # A row for each week: one task numbers them and adds up the changes.
    so_far = Window.partitionBy(F.lit(0)).orderBy("snapshot_ts")
    weeks = changes.groupBy("snapshot_ts").agg(
        F.sum(F.when(F.col("valid"), F.col("new"))).alias("new"), F.sum(F.when(F.col("valid"), F.col("moved"))).alias("moved")).select(
        "snapshot_ts", (F.row_number().over(so_far) - 1).alias("week"), F.count("*").over(Window.partitionBy(F.lit(0))).cast("int").alias("weeks"),
        (F.sum("moved").over(so_far).cast("double") / F.sum("new").over(so_far)).alias("mean"))
    weeks.write.parquet(f"{path}/weeks")
    weeks = spark.read.schema(weeks.schema).parquet(f"{path}/weeks")
    ends = weeks.select(F.col("snapshot_ts").alias("next_ts"), F.col("week").alias("next_week"))
    stretches = (changes.where("valid").join(weeks, "snapshot_ts").join(ends, "next_ts", "left")
                 .select("tconst", "averageRating", "numVotes", F.col("week").alias("first"),
                         F.coalesce("next_week", "weeks").alias("until")))
    return stretches, weeks.select("snapshot_ts", "week", "mean")


def weekly_top_chart(updates: DataFrame, basics: DataFrame, places: int = PLACES) -> DataFrame:
    """The first ``places`` titles of every week, with their place before and weeks charted.

    The score is the mean of a title's votes and of ``PRIOR_VOTES`` votes for the mean rating in
    force that week; equal scores go by votes, then by id.  Ids of no valid title do not count,
    repeated rows change nothing, and a week without rated titles has no rows.
    """
    stretches, weeks = _stretches(updates, basics)
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    means = weeks.select("week", "mean", level.alias("level")).groupBy(
        "level", F.expr("shiftright(week, level)").alias("block")).agg(F.min("mean").alias("low"), F.max("mean").alias("high"))
    parts = (stretches.withColumn("at", F.expr(_BLOCKS)).select("tconst", "averageRating", "numVotes", "at.level", "at.block")
             .join(means, ["level", "block"])
             .select("tconst", "averageRating", "numVotes", "level", "block",
                     _score(F.col("low")).alias("least"), _score(F.col("high")).alias("most")))
    sure = top_k_per_group(parts.select("level", "block", "least", "tconst"), ["level", "block"],
                           [F.desc("least"), F.asc("tconst")], places, salt_cols=["tconst"])
    bars = sure.where(F.col("rank") == places).select("level", "block", F.col("least").alias("bar"))
    able = parts.join(bars, ["level", "block"], "left").where("bar IS NULL OR most >= bar")
    in_week = able.select("tconst", "averageRating", "numVotes", F.explode(F.expr(
        "sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")).alias("week")).join(weeks, "week")
    ranked = top_k_per_group(in_week.withColumn("score", _score(F.col("mean"))), ["week"],
                             [F.desc("score"), F.desc("numVotes"), F.asc("tconst")], places, "position", ["tconst"])
    own = Window.partitionBy("tconst").orderBy("week")
    before = F.when(F.lag("week").over(own) == F.col("week") - 1, F.lag("position").over(own))
    return ranked.select("snapshot_ts", "position", "tconst", "averageRating", "numVotes", "score",
                         before.alias("previous_position"), F.row_number().over(own).alias("weeks_on_chart"))


def weekly_top_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_top_chart(read_table(spark, tables_dir, "rating_updates"), read_table(spark, tables_dir, "title_basics"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables): every title in every week, then ranked.


def chart_select(places: int) -> str:
    return with_cleaned(f"""
SELECT snapshot_ts, place AS position, tconst, averageRating, numVotes, score,
       CASE WHEN lag(week) OVER own = week - 1 THEN lag(place) OVER own END AS previous_position,
       row_number() OVER own AS weeks_on_chart
FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY score DESC, numVotes DESC, tconst) AS place
  FROM (
    SELECT w.*, v.tconst, v.averageRating, v.numVotes,
           round((v.numVotes * v.averageRating + {PRIOR_VOTES} * avg(v.averageRating) OVER (PARTITION BY w.week))
                 / (v.numVotes + {PRIOR_VOTES}), 6) AS score
    FROM (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS week
          FROM (SELECT DISTINCT snapshot_ts FROM snapshot_versions)) w
    JOIN (SELECT *, lead(snapshot_ts) OVER (PARTITION BY tconst ORDER BY snapshot_ts) AS until FROM snapshot_versions) v
      ON v.snapshot_ts <= w.snapshot_ts AND (v.until IS NULL OR w.snapshot_ts < v.until)
    WHERE v.tconst IN (SELECT tconst FROM clean_basics)))
WHERE place <= {places}
WINDOW own AS (PARTITION BY tconst ORDER BY week)""")


WEEKLY_TOP_CHART_SQL = chart_select(PLACES)
