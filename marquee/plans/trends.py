"""How ratings and votes develop over time, from weekly snapshots.

A title keeps its last snapshot until a newer one, however old.  The trend therefore adds up
*changes*: a snapshot counts as its difference from the title's one before, and a running
total over the weeks gives what is in force.  The work grows with the snapshots, never with
titles times weeks.

The forecast learns one growth curve for all titles and moves each title's last count along it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.history import current_snapshot_versions, ratings_as_of
from marquee.plans.sql_text import with_cleaned
from marquee.plans.titles import clean_basics
from marquee.sources.tables import read_table

DEFAULT_CUT_OFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
WEEKS_AHEAD = 12
WEEK_SECONDS = 7 * 24 * 3600
#: Growth curves tried first: (1 + rate * weeks) ** power, and exp(rate * weeks) for power 0.
FIRST_RATES = [0.001 * 2 ** i for i in range(11)]
POWERS = [0.0, 0.5, 1.0, 2.0]
#: Rates tried around the best one, as its multiples.
FINER_RATES = [2 ** (i / 16) for i in range(-16, 17)]


def weekly_rating_trend(updates: DataFrame, basics: DataFrame) -> DataFrame:
    """Per week and title type the rated titles, their votes and vote-weighted mean rating.

    Every week that has a snapshot is listed for each type rated by then.  A title stored
    under two types counts under both, and ids of no valid title under none.
    """
    own = Window.partitionBy("tconst").orderBy("snapshot_ts")
    stars = F.col("averageRating") * F.col("numVotes")
    changes = current_snapshot_versions(updates, cluster_by=["tconst"]).select(
        "tconst", "snapshot_ts",
        F.when(F.lag("numVotes").over(own).isNull(), 1).otherwise(0).alias("titles"),
        (F.col("numVotes") - F.coalesce(F.lag("numVotes").over(own), F.lit(0))).alias("votes"),
        (stars - F.coalesce(F.lag(stars).over(own), F.lit(0.0))).alias("stars"))
    types = clean_basics(basics).select("tconst", "titleType").distinct()
    sums = [F.sum(c).alias(c) for c in ("titles", "votes", "stars")]
    weekly = changes.join(types, "tconst", "left").groupBy("snapshot_ts", "titleType").agg(*sums)
    # From here on there is a row for each week and type at most, so one task holds them all.
    every_type = F.collect_set("titleType").over(Window.partitionBy(F.lit(0)))
    grid = weekly.select("snapshot_ts", every_type.alias("types")).distinct().select(
        "snapshot_ts", F.explode("types").alias("titleType"))
    so_far = Window.partitionBy("titleType").orderBy("snapshot_ts")
    running = grid.join(weekly, ["snapshot_ts", "titleType"], "left").select(
        "snapshot_ts", "titleType", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("titles", "votes", "stars")))
    return running.where("titles > 0").select(
        "snapshot_ts", "titleType", "titles", "votes", (F.col("stars") / F.col("votes")).alias("weighted_rating"))


@dataclass(frozen=True)
class GrowthCurve:
    """Votes as a multiple of what they were in the week ``start``, alike for all titles."""

    start: int  # seconds since 1970
    rate: float
    power: float

    def log_size(self, at: Column) -> Column:
        weeks = (F.unix_timestamp(at) - F.lit(self.start)) / WEEK_SECONDS
        return F.lit(self.rate) * weeks if self.power == 0 else F.lit(self.power) * F.log(1 + F.lit(self.rate) * weeks)


def _known(updates: DataFrame, cut_off: dt.datetime) -> DataFrame:
    return updates.where((F.col("loaded_at") <= F.lit(cut_off)) & (F.col("snapshot_ts") <= F.lit(cut_off)))


def learn_growth(updates: DataFrame, cut_off: dt.datetime = DEFAULT_CUT_OFF) -> GrowthCurve:
    """The curve that best tells each snapshot's votes from the title's one before.

    Learns only from rows loaded and dated up to ``cut_off``.  The candidates' mean absolute
    errors, in logarithms, come from one pass over the snapshots, then from a second one over
    finer rates.  Without two snapshots of any title the curve is flat.
    """
    own = Window.partitionBy("tconst").orderBy("snapshot_ts")
    steps = current_snapshot_versions(_known(updates, cut_off), cluster_by=["tconst"]).select(
        "snapshot_ts", F.lag("snapshot_ts").over(own).alias("before"),
        F.log(F.col("numVotes") / F.lag("numVotes").over(own)).alias("growth")).where("before IS NOT NULL")
    start = steps.agg(F.min(F.unix_timestamp("before"))).first()[0]
    if start is None:
        return GrowthCurve(int(cut_off.timestamp()), 0.0, 0.0)

    def best(curves: list[GrowthCurve]) -> GrowthCurve:
        errors = steps.agg(*(F.avg(F.abs(F.col("growth") - c.log_size(F.col("snapshot_ts")) + c.log_size(F.col("before"))))
                             for c in curves)).first()
        return min(zip(errors, range(len(curves)), curves))[2]

    rough = best([GrowthCurve(start, rate, power) for power in POWERS for rate in [0.0, *FIRST_RATES]])
    return best([GrowthCurve(start, rough.rate * finer, rough.power) for finer in FINER_RATES])


def mondays_after(cut_off: dt.datetime, weeks: int = WEEKS_AHEAD) -> list[dt.datetime]:
    """The first ``weeks`` Mondays at 00:00 UTC later than ``cut_off``."""
    day = cut_off.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    first = day + dt.timedelta(days=7 - day.weekday())
    return [first + dt.timedelta(weeks=i) for i in range(weeks)]


def vote_forecast(updates: DataFrame, cut_off: dt.datetime = DEFAULT_CUT_OFF, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Each known title's votes in the weeks after ``cut_off``: its last count, grown on.

    Rows loaded or dated later than ``cut_off`` have no part in it.
    """
    curve = learn_growth(updates, cut_off)
    known = ratings_as_of(updates, cut_off)
    coming = F.explode(F.array(*(F.lit(monday) for monday in mondays_after(cut_off, weeks))))
    ahead = known.select("tconst", F.col("snapshot_ts").alias("last_ts"), F.col("numVotes").alias("last_votes"),
                         coming.alias("snapshot_ts"))
    grown = F.exp(curve.log_size(F.col("snapshot_ts")) - curve.log_size(F.greatest("last_ts", F.timestamp_seconds(F.lit(curve.start)))))
    return ahead.select("tconst", "snapshot_ts", "last_votes", (F.col("last_votes") * grown).alias("forecast"))


def weekly_rating_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rating_trend(read_table(spark, tables_dir, "rating_updates"), read_table(spark, tables_dir, "title_basics"))


def vote_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_forecast(read_table(spark, tables_dir, "rating_updates"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables): every title in every week, carried forward.

WEEKLY_RATING_TREND_SQL = with_cleaned("""
SELECT w.snapshot_ts, b.titleType, count(DISTINCT v.tconst) AS titles, CAST(sum(v.numVotes) AS BIGINT) AS votes,
       sum(v.averageRating * v.numVotes) / sum(v.numVotes) AS weighted_rating
FROM (SELECT DISTINCT snapshot_ts FROM snapshot_versions) w
JOIN (SELECT *, lead(snapshot_ts) OVER (PARTITION BY tconst ORDER BY snapshot_ts) AS until FROM snapshot_versions) v
  ON v.snapshot_ts <= w.snapshot_ts AND (v.until IS NULL OR w.snapshot_ts < v.until)
JOIN (SELECT DISTINCT tconst, titleType FROM clean_basics) b ON b.tconst = v.tconst
GROUP BY 1, 2""")
