"""Approximate answers checked against exact ones, and the stratified sample's laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans.estimates import approx_distinct_people_per_type, approx_runtime_quantiles
from marquee.plans.reports import sample_titles_per_type
from marquee.plans.titles import clean_basics
from marquee.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return {t: read_table(spark, d, t) for t in ("title_basics", "title_principals")}


def test_distinct_people_within_five_percent(tables):
    basics, principals = tables["title_basics"], tables["title_principals"]
    typed = clean_basics(basics).select("tconst", "titleType").distinct()
    exact = {r["titleType"]: r["n"] for r in principals.join(typed, "tconst").groupBy("titleType")
             .agg(F.count_distinct("nconst").alias("n")).collect()}
    got = {r["titleType"]: r["people"] for r in approx_distinct_people_per_type(basics, principals).collect()}
    assert set(got) == {r["titleType"] for r in typed.select("titleType").distinct().collect()}
    for t, people in got.items():
        want = exact.get(t, 0)
        assert abs(people - want) <= 0.05 * want, (t, people, want)


def test_runtime_quantiles_by_rank(tables):
    basics = tables["title_basics"]
    runtimes = {}
    for r in clean_basics(basics, dedupe=True).where("runtimeMinutes IS NOT NULL").collect():
        runtimes.setdefault(r["titleType"], []).append(r["runtimeMinutes"])
    for r in approx_runtime_quantiles(basics).collect():
        values = sorted(runtimes[r["titleType"]])
        n = len(values)
        assert r["timed_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sample_takes_exact_share_of_each_type(tables):
    basics = tables["title_basics"]
    population = clean_basics(basics).select("tconst", "titleType").distinct()
    sizes = {r["titleType"]: r["count"] for r in population.groupBy("titleType").count().collect()}
    drawn = sample_titles_per_type(basics, seed=7).collect()
    pairs = [(r["tconst"], r["titleType"]) for r in drawn]
    assert len(pairs) == len(set(pairs))
    per_type = {}
    for _, t in pairs:
        per_type[t] = per_type.get(t, 0) + 1
    assert per_type == {t: math.ceil(n / 100) for t, n in sizes.items()}
    members = {(r["tconst"], r["titleType"]) for r in population.collect()}
    assert set(pairs) <= members
    again = [(r["tconst"], r["titleType"]) for r in sample_titles_per_type(basics, seed=7).collect()]
    assert sorted(again) == sorted(pairs)
    other = {(r["tconst"], r["titleType"]) for r in sample_titles_per_type(basics, seed=8).collect()}
    assert other != set(pairs)
