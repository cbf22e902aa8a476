"""Read the staged tables of a catalogue folder against their explicit schemas.

A catalogue folder holds one Parquet dataset per table, named ``<table>.parquet``.  Reading
with the declared schema (never an inferred one) keeps types stable when a table is empty
or a file was written by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import ALL_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The staged table ``name`` with its declared schema and column order."""
    schema = ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """The staged table ``name`` read as a stream of arriving Parquet files.

    The path is given as a one-name glob so the file source accepts both a single file and
    a folder of files that keep arriving.
    """
    schema = ALL_TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")
