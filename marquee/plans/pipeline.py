"""From landed files to the six published datasets, as one Spark application.

``ingest_directory`` loads a landing folder into the staging warehouse (one split scan and
one write per table, committed as one load); ``run_pipeline`` then refreshes the catalogue
from the committed staging tables.  Staging is a fresh warehouse per run unless one is
given, so every run equals a first load of the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.catalog import RefreshResult, refresh_catalog
from marquee.sources.staging import StagingWarehouse


def ingest_directory(spark: SparkSession, root: str, warehouse_root: str, resume: bool = False) -> DataFrame:
    """Load every routed file under ``root``; returns rows appended per staging table."""
    return StagingWarehouse(spark, warehouse_root).load_folder(root, resume=resume)


def run_pipeline(spark: SparkSession, root: str, warehouse_root: str, out_dir: str) -> RefreshResult:
    warehouse = StagingWarehouse(spark, warehouse_root)
    warehouse.load_folder(root, resume=True)
    return refresh_catalog(spark, warehouse.read("title_basics"), warehouse.read("title_ratings"),
                           warehouse.read("title_akas"), out_dir)
