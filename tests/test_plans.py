"""Plan shape: filters reach the Parquet scan, scans read only needed columns, the
cleaning chain stays in the JVM, and no job pairs rows by a Cartesian product."""

from __future__ import annotations

from marquee.plans import network, people, reports, titles
from marquee.plans.quality import column_profile
from marquee.schemas import STAGING
from marquee.sources.tables import read_table


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rating_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(titles.clean_ratings(read_table(spark, sf0001, "title_ratings")))
    assert "PushedFilters: [IsNotNull(averageRating), IsNotNull(numVotes), GreaterThan(averageRating,0.0)" in plan


def test_flagship_reads_only_needed_columns_and_stays_in_the_jvm(spark, sf0001):
    df = titles.join_basics_akas_ratings(titles.clean_basics(read_table(spark, sf0001, "title_basics")),
                                         titles.clean_akas(read_table(spark, sf0001, "title_akas")),
                                         titles.clean_ratings(read_table(spark, sf0001, "title_ratings")))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "ReadSchema: struct<tconst:string,titleType:string,primaryTitle:string,originalTitle:string," \
           "startYear:string,endYear:string>" in plan


def test_no_cartesian_products(spark, sf0001):
    principals = read_table(spark, sf0001, "title_principals")
    basics = read_table(spark, sf0001, "title_basics")
    for df in (network.collaboration_pairs(principals), people.top_credited_people(principals),
               reports.rating_rank_within_type(basics, read_table(spark, sf0001, "title_ratings")),
               reports.sample_titles_per_type(basics)):
        assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)


def _exchanges(df) -> int:
    simple = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    return simple.count("Exchange hashpartitioning")


def test_snapshot_jobs_collapse_copies_then_shuffle_by_title(spark, sf0001):
    from marquee.plans import history

    updates = read_table(spark, sf0001, "rating_updates")
    for df in (history.current_snapshot_versions(updates), history.rating_history_intervals(updates),
               history.rating_change_alerts(updates)):
        simple = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
        assert _exchanges(df) == 2
        assert simple.count("HashAggregate(keys=[tconst") >= 2


def test_cluster_conf_sizes_partitions_from_input():
    from marquee.session import cluster_conf

    conf = cluster_conf(input_bytes=100 << 40, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_conf(input_bytes=1 << 20, total_cores=16)["spark.sql.shuffle.partitions"] == "48"


def test_profile_lists_columns_of_empty_table(spark):
    empty = spark.createDataFrame([], STAGING["title_ratings"])
    assert sorted(column_profile("title_ratings", empty).collect()) == [
        ("title_ratings", name, 0, 0, 0, 0, 0) for name in ("averageRating", "numVotes", "tconst")]
