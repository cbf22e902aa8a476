"""Reading the corpus tables, and writing intermediate tables where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_work_dir
from marquee.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that reach a Python step at once; whole texts of more rows fill both processes' memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def lower_ascii(text):
    """``text`` with A-Z lower-cased and every other character as it is.

    A text of single-byte characters takes Spark's fast path; the others are translated.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def column(name: str):
    """The column of exactly this name, whatever characters it has."""
    return F.col(f"`{name.replace('`', '``')}`")


def carried(columns: list[str]):
    """A struct ``carried`` of the named columns, to take along through a Python step."""
    return F.struct(*map(column, columns) if columns else [F.lit(0).alias("none")]).alias("carried")


def parts_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows.

    Gives memory that Arrow no longer uses back after each batch, as several Python workers
    of a chain of steps share an executor.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block and are put back after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage (a lost executor never replays the steps before it) and lets Spark
    delete the shuffle files of those steps as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with session_conf(spark, {SHUFFLE_CLEANUP: "true", **SMALL_BATCHES}):
        planned = df.select("*")  # a plan takes the setting when it is made
        planned.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Empty tables that ``stored`` wrote and that no later step reads, to free their disk."""
    for table in tables:
        nothing = table.sparkSession.createDataFrame([], table.schema)
        nothing.write.mode("overwrite").parquet(table.stored_at)
