"""Published datasets: whole-dataset overwrite, one file per folder, pruned read-back;
rating merges that are idempotent and as-of reads that ignore later loads."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marquee.plans.catalog import refresh_catalog
from marquee.plans.history import MERGED_RATINGS, base_ratings, latest_updates, merge_into_table, ratings_as_of
from marquee.plans.publishing import publish_single_file, read_title_type
from marquee.plans.titles import clean_basics, clean_ratings, join_basics_ratings
from marquee.schemas import CLEAN_BASICS
from marquee.sources.parquet import publish, publish_version, read_published
from marquee.sources.tables import read_table


def _folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("titleType="))


def test_overwrite_replaces_whole_dataset(spark, sf0001, scratch_dir):
    basics = clean_basics(read_table(spark, sf0001, "title_basics"))
    path = os.path.join(scratch_dir, "basics")
    publish(basics, path, "titleType")
    assert len(_folders(path)) == basics.select("titleType").distinct().count()
    publish(basics.where(F.col("titleType") == "movie"), path, "titleType")
    assert _folders(path) == ["titleType=movie"]
    back = read_published(spark, path, CLEAN_BASICS, "titleType")
    assert back.columns == CLEAN_BASICS.fieldNames()
    assert back.count() == basics.where(F.col("titleType") == "movie").count()


def test_single_file_per_folder(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "basics")
    report = {r["titleType"]: (r["files"], r["rows"]) for r in
              publish_single_file(spark, read_table(spark, sf0001, "title_basics"), path).collect()}
    for folder in _folders(path):
        files = [f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet")]
        assert len(files) == 1
    assert {f[1] for f in report.values()} and all(v[0] == 1 for v in report.values())
    assert sum(v[1] for v in report.values()) == clean_basics(read_table(spark, sf0001, "title_basics")).count()


@pytest.mark.parametrize("single_file", [True, False])
def test_rows_are_not_sorted_for_a_partitioned_write(spark, scratch_dir, single_file):
    """Spark leaves the sort out when a task may hold a file open for each folder."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    held = F.udf(lambda _: TaskContext.get().getLocalProperty(setting))
    publish(spark.range(40).select((F.col("id") % 4).alias("part"), held("id").alias("held")), scratch_dir, "part",
            single_file=single_file)
    assert {r["held"] for r in spark.read.parquet(scratch_dir).collect()} == {"24"}
    assert spark.conf.get(setting) == before


def test_a_partitioned_write_moves_no_rows(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 3).select("id", (F.col("id") % 4).alias("part"))
    spark.sparkContext.setJobGroup("partitioned write", "")
    try:
        publish(rows, scratch_dir, "part")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("partitioned write")]
    assert sum(len(job.stageIds) for job in jobs) == 1
    assert spark.read.parquet(scratch_dir).count() == 4000


def test_partition_read_prunes_to_one_folder(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "basics_ratings")
    joined = join_basics_ratings(clean_basics(read_table(spark, sf0001, "title_basics")),
                                 clean_ratings(read_table(spark, sf0001, "title_ratings")))
    publish(joined, path, "titleType")
    movies = read_title_type(spark, path, "movie")
    plan = spark._jvm.PythonSQLUtils.explainString(movies._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(titleType" in plan and "= movie)" in plan
    assert movies.columns[1] == "titleType"
    assert movies.count() == joined.where(F.col("titleType") == "movie").count()


def test_refresh_twice_gives_same_datasets(spark, sf0001, scratch_dir):
    t = {n: read_table(spark, sf0001, n) for n in ("title_basics", "title_ratings", "title_akas")}
    out = os.path.join(scratch_dir, "catalog")
    first = refresh_catalog(spark, t["title_basics"], t["title_ratings"], t["title_akas"], out)
    snapshot = {n: Counter(map(str, first.read(spark, n).collect())) for n in ("basics", "basics_akas_ratings")}
    second = refresh_catalog(spark, t["title_basics"], t["title_ratings"], t["title_akas"], out)
    for n, rows in snapshot.items():
        assert Counter(map(str, second.read(spark, n).collect())) == rows
    assert sorted(os.listdir(out)) == sorted(["basics", "ratings", "akas", "basics_ratings", "basics_akas",
                                              "basics_akas_ratings"])


def test_merge_is_idempotent(spark, sf0001, scratch_dir):
    table = os.path.join(scratch_dir, "ratings")
    publish_version(base_ratings(read_table(spark, sf0001, "title_ratings")), table)
    updates = latest_updates(read_table(spark, sf0001, "rating_updates"))
    once = Counter(merge_into_table(spark, table, updates).collect())
    twice = Counter(merge_into_table(spark, table, updates).collect())
    assert once == twice
    assert sum(once.values()) == len({r[0] for r in once})


def test_restatement_with_fewer_votes_wins_after_a_stopped_merge(spark, scratch_dir):
    table = os.path.join(scratch_dir, "ratings")
    week = dt.datetime(2024, 1, 1)

    def loaded(day, rating, votes):
        return spark.createDataFrame([("tt1", rating, votes, week, dt.datetime(2024, 1, day))], MERGED_RATINGS)

    publish_version(loaded(2, 9.0, 100), table)
    os.makedirs(os.path.join(table, "v00000002"))
    with open(os.path.join(table, "v00000002", "part-0.parquet"), "w") as unfinished:
        unfinished.write("cut short")
    assert merge_into_table(spark, table, loaded(3, 6.0, 90)).collect() == [("tt1", 6.0, 90, week)]
    assert merge_into_table(spark, table, loaded(2, 9.0, 100)).collect() == [("tt1", 6.0, 90, week)]


def test_as_of_ignores_rows_loaded_later(spark):
    rows = [("tt1", 7.0, 10, dt.datetime(2023, 12, 25), dt.datetime(2023, 12, 26)),
            ("tt1", 9.0, 20, dt.datetime(2023, 12, 18), dt.datetime(2024, 1, 2)),
            ("tt1", 0.0, 20, dt.datetime(2023, 12, 31), dt.datetime(2023, 12, 31)),
            ("tt2", 5.0, 3, dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8))]
    df = spark.createDataFrame(rows, "tconst string, averageRating double, numVotes int, "
                                     "snapshot_ts timestamp, loaded_at timestamp")
    got = [(r["tconst"], r["averageRating"]) for r in ratings_as_of(df).collect()]
    assert got == [("tt1", 7.0)]
