"""The weekly catalogue refresh: staged basics, ratings and alternate titles in, six
published datasets out.

Order of work:

1. Clean the three staged tables and publish ``basics`` (by title type), ``ratings`` and
   ``akas``.  Each is computed from one scan of its staged table; the three writes are
   independent and are submitted together.
2. Build the three joins from the *published* clean datasets.  Reading them back cuts the
   lineage at a durable copy, so a lost executor costs a re-read of clean Parquet rather
   than a re-run of the cleaning, and the scans are pruned to the joined columns.  Each
   is shuffled by title id once and cached, so the three joins share that one shuffle.
3. Publish ``basics_ratings``, ``basics_akas`` and ``basics_akas_ratings`` by title type.

Every write replaces its dataset whole (stale title-type folders included), so running
the refresh again, or again after a stop, leaves the same six datasets.  The quarantine
of rows without a start year is returned to the caller and not published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from marquee.plans.titles import (
    BASICS_AKAS_RATINGS_DEDUPED_SQL,
    BASICS_AKAS_RATINGS_SQL,
    clean_akas,
    clean_basics,
    clean_ratings,
    join_basics_akas,
    join_basics_akas_ratings,
    join_basics_ratings,
    quarantine_missing_start,
)
from marquee.schemas import PUBLISHED
from marquee.session import new_work_dir
from marquee.sources.parquet import publish, read_published, run_together
from marquee.sources.tables import read_table


@dataclass
class RefreshResult:
    out_dir: str
    quarantine: DataFrame

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema, partition_by = PUBLISHED[name]
        return read_published(spark, self.path(name), schema, partition_by)


BASICS_JOIN_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "startYear", "endYear"]
ROWS_PER_PARTITION = 2_000_000


def _by_title(df: DataFrame, key: str, parts: int) -> DataFrame:
    return df.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)


def join_partitions(spark: SparkSession, *datasets: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for joining published datasets, so that the largest one fills each with at
    most ``rows_per_partition`` rows; never fewer than the cluster's task slots.  Parquet
    files tell their row counts without being read."""
    rows = max(df.count() for df in datasets)
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition))


def refresh_catalog(spark: SparkSession, basics: DataFrame, ratings: DataFrame, akas: DataFrame,
                    out_dir: str, dedupe: bool = False) -> RefreshResult:
    """Clean, join and publish the six datasets under ``out_dir``."""
    result = RefreshResult(out_dir=out_dir, quarantine=quarantine_missing_start(basics))

    def _write(name: str, df: DataFrame):
        return lambda: publish(df, result.path(name), PUBLISHED[name][1])

    run_together(_write("basics", clean_basics(basics, dedupe=dedupe)),
                 _write("ratings", clean_ratings(ratings, dedupe=dedupe)),
                 _write("akas", clean_akas(akas)))

    # Each clean dataset is read back and hash-partitioned by title id once; the three
    # joins then meet co-partitioned inputs and shuffle nothing more.
    clean_b, clean_r, clean_a = (result.read(spark, name) for name in ("basics", "ratings", "akas"))
    parts = join_partitions(spark, clean_b, clean_r, clean_a)
    clean_b = _by_title(clean_b.select(*BASICS_JOIN_COLUMNS), "tconst", parts)
    clean_r = _by_title(clean_r, "tconst", parts)
    clean_a = _by_title(clean_a, "titleId", parts)
    try:
        run_together(*[df.count for df in (clean_b, clean_r, clean_a)])
        run_together(_write("basics_ratings", join_basics_ratings(clean_b, clean_r)),
                     _write("basics_akas", join_basics_akas(clean_b, clean_a)),
                     _write("basics_akas_ratings", join_basics_akas_ratings(clean_b, clean_a, clean_r)))
    finally:
        for df in (clean_b, clean_r, clean_a):
            df.unpersist()
    return result


def catalog_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh over a catalogue folder and return the flagship dataset's rows."""
    result = refresh_catalog(spark, read_table(spark, tables_dir, "title_basics"),
                             read_table(spark, tables_dir, "title_ratings"),
                             read_table(spark, tables_dir, "title_akas"),
                             new_work_dir(spark, "catalog_refresh"))
    return result.read(spark, "basics_akas_ratings")


def catalog_refresh_deduped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same refresh with repeated basics and ratings rows collapsed before the joins,
    so a title staged twice is published once; returns the flagship dataset's rows."""
    result = refresh_catalog(spark, read_table(spark, tables_dir, "title_basics"),
                             read_table(spark, tables_dir, "title_ratings"),
                             read_table(spark, tables_dir, "title_akas"),
                             new_work_dir(spark, "catalog_refresh_deduped"), dedupe=True)
    return result.read(spark, "basics_akas_ratings")


# The refresh returns the flagship dataset, so its reference SQL is the flagship join's.
CATALOG_REFRESH_SQL = BASICS_AKAS_RATINGS_SQL
CATALOG_REFRESH_DEDUPED_SQL = BASICS_AKAS_RATINGS_DEDUPED_SQL
