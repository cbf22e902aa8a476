from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans.chart import _BLOCKS, LEVELS, PLACES, chart_select, weekly_top_chart
from marquee.schemas import RATING_UPDATES, TITLE_BASICS
from marquee.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tables, places", [("sf001", PLACES), ("sf001", 7), ("odd", 3)])
def test_chart_equals_ranking_every_title_in_every_week(spark, request, tables, places):
    folder = request.getfixturevalue(tables)
    chart = weekly_top_chart(read_table(spark, folder, "rating_updates"), read_table(spark, folder, "title_basics"), places)
    assert_same_rows(chart, folder, chart_select(places))


def test_places_weeks_and_ties(spark):
    """Made-up snapshots: b leads, a overtakes it after three weeks, c ties with a but comes later by id."""
    weeks = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=i) for i in range(5)]
    rows = [("b", 8.0, 1000, weeks[0]), ("a", 5.0, 1000, weeks[0]), ("unknown", 9.0, 9000, weeks[1]), ("a", 9.0, 1000, weeks[3]),
            ("c", 9.0, 1000, weeks[4]), ("c", 9.0, 1000, weeks[4])]
    titles = [(t, "movie", t, t, 0, "2000", None, None, None) for t in "abca"]
    chart = weekly_top_chart(spark.createDataFrame([(*r, r[3]) for r in rows], RATING_UPDATES),
                             spark.createDataFrame(titles, TITLE_BASICS), 2)
    got = {}
    for r in chart.orderBy("snapshot_ts", "position").collect():
        got.setdefault(r["snapshot_ts"].astimezone(dt.timezone.utc), []).append(
            (r["tconst"], r["previous_position"], r["weeks_on_chart"]))
    assert [got.get(week) for week in weeks if week != weeks[2]] == [
        [("b", None, 1), ("a", None, 1)], [("b", 1, 2), ("a", 2, 2)], [("a", 2, 3), ("b", 1, 3)],
        [("a", 1, 4), ("c", None, 1)]]
    assert weekly_top_chart(spark.createDataFrame([], RATING_UPDATES), spark.createDataFrame(titles, TITLE_BASICS)).count() == 0


def test_blocks_cover_each_stretch_once(spark):
    ends = [(a, b) for a in range(12) for b in range(a + 1, 40)] + [(5, 3 * 2 ** LEVELS + 1)]
    blocks = spark.createDataFrame(ends, "first int, until int").selectExpr("first", "until", f"{_BLOCKS} AS at")
    weeks = {}
    for r in blocks.collect():
        size = 2 ** r["at"]["level"]
        weeks.setdefault((r["first"], r["until"]), []).extend(range(r["at"]["block"] * size, (r["at"]["block"] + 1) * size))
    assert {key: sorted(own) for key, own in weeks.items()} == {(a, b): list(range(a, b)) for a, b in ends}
