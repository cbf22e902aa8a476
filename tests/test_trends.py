from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marquee.plans.history import current_snapshot_versions
from marquee.plans.trends import (
    DEFAULT_CUT_OFF,
    WEEKLY_RATING_TREND_SQL,
    learn_growth,
    mondays_after,
    vote_forecast,
    weekly_rating_trend_job,
)
from marquee.schemas import RATING_UPDATES
from marquee.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trend_equals_carrying_every_title_forward(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(weekly_rating_trend_job(spark, folder), folder, WEEKLY_RATING_TREND_SQL)


def test_forecast_halves_the_error_of_the_last_value(spark, sf001):
    updates = read_table(spark, sf001, "rating_updates")
    forecast = vote_forecast(updates)
    seen = current_snapshot_versions(updates).select("tconst", "snapshot_ts", "numVotes")
    error, naive, n = forecast.join(seen, ["tconst", "snapshot_ts"]).agg(
        F.avg(F.abs(F.log(F.col("forecast") / F.col("numVotes")))),
        F.avg(F.abs(F.log(F.col("last_votes") / F.col("numVotes")))), F.count("*")).first()
    assert n > 100 and error <= naive / 2


def test_later_rows_change_nothing(spark, sf0001):
    updates = read_table(spark, sf0001, "rating_updates")
    late = (F.col("loaded_at") > F.lit(DEFAULT_CUT_OFF)) | (F.col("snapshot_ts") > F.lit(DEFAULT_CUT_OFF))
    changed = updates.withColumn("numVotes", F.when(late, 7_000_000).otherwise(F.col("numVotes")))
    rows = rows_of_spark(vote_forecast(updates))
    assert rows == rows_of_spark(vote_forecast(changed)) == rows_of_spark(vote_forecast(updates.where(~late)))
    assert all(row[3] > 0 for row in rows)


@pytest.mark.parametrize("grow", [lambda w: math.exp(0.03 * w), lambda w: 1 + 0.2 * w, lambda w: 1.0])
def test_growth_of_any_shape_is_learned(spark, grow):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    weeks = [start + dt.timedelta(weeks=w) for w in range(0, 27, 3)]
    rows = [(f"tt{i}", 5.0, round(10_000 * (i + 1) * grow(3 * n)), week, week)
            for i in range(20) for n, week in enumerate(weeks[i % 3:], i % 3)]
    updates = spark.createDataFrame(rows, RATING_UPDATES)
    for row in vote_forecast(updates).collect():
        at = (row["snapshot_ts"].astimezone(dt.timezone.utc) - start).days / 7
        assert row["forecast"] == pytest.approx(10_000 * (int(row["tconst"][2:]) + 1) * grow(at), rel=0.03)


def test_without_snapshots(spark):
    nothing = spark.createDataFrame([], RATING_UPDATES)
    assert learn_growth(nothing).rate == 0 and vote_forecast(nothing).count() == 0
    assert [d.day for d in mondays_after(DEFAULT_CUT_OFF, 2)] == [8, 15]
