"""Jobs that run the streaming queries over a catalogue folder until it is drained.

The source table is read as a stream of its Parquet files; ``availableNow`` processes
everything present in as many batches as the file limits give, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.landing import staged_row_counts
from marquee.session import new_work_dir
from marquee.sources.staging import StagingWarehouse
from marquee.sources.tables import stream_table
from marquee.streaming.landing import start_landed_ingest
from marquee.streaming.ratings import (
    read_latest_ratings,
    read_weekly_arrivals,
    start_latest_ratings,
    start_weekly_arrivals,
)


def stream_latest_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "latest_ratings")
    query = start_latest_ratings(stream_table(spark, tables_dir, "rating_updates"),
                                 f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    return read_latest_ratings(spark, f"{work}/changes")


def stream_weekly_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "weekly_arrivals")
    query = start_weekly_arrivals(stream_table(spark, tables_dir, "rating_updates"),
                                  f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    return read_weekly_arrivals(spark, f"{work}/changes")


def stream_landed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "landed_stream")
    warehouse = StagingWarehouse(spark, f"{work}/staging")
    query = start_landed_ingest(stream_table(spark, tables_dir, "tsv_lines"), warehouse, f"{work}/checkpoint")
    query.awaitTermination()
    return staged_row_counts(warehouse)
