"""Publishing Parquet datasets and reading them back.

A published dataset is replaced whole on every write, including ``titleType`` folders the
new data no longer has (static overwrite).  In a partitioned write, each task keeps one file
open for every folder it has rows of: rows are neither moved nor sorted by the partition
column first, so a write needs little memory however many rows a task has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Files that a task of a partitioned write holds open; rows of further folders are sorted.
OPEN_FILES = 24
#: Bytes that an open file gathers before it writes them.
ROW_GROUP = 16 << 20
_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_lock, _writes, _before = Lock(), 0, None


@contextmanager
def _files_held_open(spark: SparkSession) -> Iterator[None]:
    """Let writes keep several files open; the last of concurrent ones restores the setting."""
    global _writes, _before
    with _lock:
        if not _writes:
            _before = spark.conf.get(_SETTING)
            spark.conf.set(_SETTING, str(OPEN_FILES))
        _writes += 1
    try:
        yield
    finally:
        with _lock:
            _writes -= 1
            if not _writes:
                spark.conf.set(_SETTING, _before)


def publish(df: DataFrame, path: str, partition_by: str | None = None, single_file: bool = False) -> None:
    """Overwrite the dataset at ``path`` with ``df``.

    ``single_file`` writes exactly one data file per folder (or one file in all): the rows
    are shuffled by the partition column so each folder is written by one task.
    """
    out = df
    if single_file:
        out = df.repartition(1) if partition_by is None else df.repartition(F.col(partition_by))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is None:
        writer.parquet(path)
        return
    with _files_held_open(df.sparkSession):
        writer.option("parquet.block.size", ROW_GROUP).partitionBy(partition_by).parquet(path)


def read_published(spark: SparkSession, path: str, schema: T.StructType,
                   partition_by: str | None = None) -> DataFrame:
    """Read a published dataset with its own schema and column order.

    Parquet puts the partition column last on read and would otherwise infer its type; the
    explicit schema and the final ``select`` restore the published layout.  An empty text
    in the partition column is stored like a missing one and read back as empty; filters on
    the column still choose folders.
    """
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if partition_by is None:
        return rows
    return rows.withColumn(partition_by, F.coalesce(partition_by, F.lit("")))


def versions_of(spark: SparkSession, table: str) -> dict[int, bool]:
    """The versions of a table, and whether each was written to its end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("v")]
    return {int(path.getName()[1:]): fs.exists(path.suffix("/_SUCCESS")) for path in found}


def publish_version(df: DataFrame, table: str) -> None:
    """Write ``df`` as the next version of ``table``.

    Readers move to it once Spark has marked it as complete, so a write that stops leaves
    the version before it in place.  ``df`` may read the table itself.
    """
    number = max(versions_of(df.sparkSession, table), default=0) + 1
    df.write.parquet(f"{table}/v{number:08d}")


def read_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of ``table``."""
    complete = [number for number, done in versions_of(spark, table).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of {table}")
    return spark.read.schema(schema).parquet(f"{table}/v{max(complete):08d}")


def partition_layout(spark: SparkSession, path: str, partition_by: str) -> DataFrame:
    """Per value of the partition column, the number of data files that hold its rows."""
    rows = spark.read.parquet(path).select(
        F.coalesce(F.col(partition_by).cast("string"), F.lit("")).alias(partition_by), F.col("_metadata.file_path"))
    return rows.groupBy(partition_by).agg(F.countDistinct("file_path").cast("int").alias("files"))


def run_together(*jobs: Callable[[], None], max_workers: int | None = None) -> None:
    """Run independent Spark actions from concurrent driver threads.

    Small outputs leave most task slots idle while their job runs; submitted together, the
    scheduler fills those slots with the other jobs' tasks.  On a saturated cluster this
    changes nothing.  The first failure is raised after all jobs have ended.
    """
    if len(jobs) <= 1:
        for job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
    for future in futures:
        future.result()
