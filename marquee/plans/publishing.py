"""Publishing layouts: one file per title-type folder, and partition-pruned read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.titles import clean_basics, clean_ratings, join_basics_ratings
from marquee.plans.sql_text import with_cleaned
from marquee.schemas import BASICS_RATINGS, CLEAN_BASICS
from marquee.session import new_work_dir
from marquee.sources.parquet import partition_layout, publish, read_published
from marquee.sources.tables import read_table


def publish_single_file(spark: SparkSession, basics: DataFrame, path: str) -> DataFrame:
    """Publish clean basics with exactly one data file per title-type folder; report the
    file and row count of every folder."""
    publish(clean_basics(basics), path, "titleType", single_file=True)
    rows = (read_published(spark, path, CLEAN_BASICS, "titleType").groupBy("titleType")
            .agg(F.count(F.lit(1)).alias("rows")))
    return partition_layout(spark, path, "titleType").join(rows, "titleType", "inner").select(
        "titleType", "files", "rows")


def read_title_type(spark: SparkSession, path: str, title_type: str) -> DataFrame:
    """Rows of one title type from a published ``basics_ratings`` dataset.

    The equality on the partition column prunes the scan to that one folder, and the
    explicit schema restores the published column order and types.
    """
    # Only the empty type is stored under another name; others are filtered as they are.
    return read_published(spark, path, BASICS_RATINGS, None if title_type else "titleType").where(
        F.col("titleType") == title_type)


def publish_single_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'basics_single_file')}/basics"
    return publish_single_file(spark, read_table(spark, tables_dir, "title_basics"), path)


def published_partition_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'basics_ratings')}/basics_ratings"
    joined = join_basics_ratings(clean_basics(read_table(spark, tables_dir, "title_basics")),
                                 clean_ratings(read_table(spark, tables_dir, "title_ratings")))
    publish(joined, path, "titleType")
    return read_title_type(spark, path, "movie")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

PUBLISH_SINGLE_FILE_SQL = with_cleaned(
    "SELECT titleType, CAST(1 AS INTEGER) AS files, count(*) AS rows FROM clean_basics GROUP BY titleType")
PUBLISHED_PARTITION_READ_SQL = with_cleaned("SELECT * FROM basics_ratings WHERE titleType = 'movie'")
