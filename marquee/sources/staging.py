"""Staging tables loaded from landed files, appended load by load with a commit record.

Layout under a warehouse folder::

    <table>/load_id=<id>/part-*.parquet                     rows of one load (with source file and line)
    _loads/load_id=<id>/table_name=<table>/part-*.parquet   commit record: one row per file

A load writes the rows of each table, and that table's commit record as soon as they are
there.  Readers see only committed rows, so what a stopped load left unfinished stays
invisible, and running again with ``resume=True`` loads exactly the files that no record
holds.  Each file is therefore appended exactly once.  A stream derives the load id from
its own id and the batch, so a replayed batch rewrites the same folders.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from marquee.schemas import STAGING
from marquee.session import new_work_dir
from marquee.sources.landed import LINE_COLUMNS, data_lines, file_manifest, list_landed_files, parse_fields, scan_tsv
from marquee.sources.parquet import run_together

LOADS = "_loads"
LOAD_RECORD = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("load_id", T.StringType(), True),
    T.StructField("table_name", T.StringType(), True),
])


def _make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) on the path's file system; an existing one is kept."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


class StagingWarehouse:
    """The five staging tables under ``root``, loaded from landed lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stored_schema(self, table: str) -> T.StructType:
        lineage = [T.StructField("file_path", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
        return T.StructType(lineage + STAGING[table].fields + [T.StructField("load_id", T.StringType(), True)])

    # -- creation and reading ------------------------------------------------------------

    def create_tables(self) -> None:
        """Create the five staging tables and the commit log if absent; existing rows stay.

        A table is its folder; every read applies the table's declared schema, so an empty
        folder already reads as an empty table of the right shape.
        """
        for table in STAGING:
            _make_dirs(self.spark, self.table_path(table))
        _make_dirs(self.spark, f"{self.root}/{LOADS}")

    def load_records(self) -> DataFrame:
        return self.spark.read.schema(LOAD_RECORD).parquet(f"{self.root}/{LOADS}")

    def read(self, table: str, lineage: bool = False) -> DataFrame:
        """Committed rows of ``table``; loads without a commit record are not visible.

        The semi-join on the commit log's load ids is a join on the partition column, so
        dynamic partition pruning limits the scan to committed load folders.
        """
        stored = self.spark.read.schema(self.stored_schema(table)).parquet(self.table_path(table))
        committed = self.load_records().where(F.col("table_name") == table).select("load_id").distinct()
        visible = stored.join(committed, "load_id", "left_semi")
        cols = (LINE_COLUMNS if lineage else []) + STAGING[table].fieldNames()
        return visible.select(*cols)

    def row_counts(self, load_ids: list[str] | None = None) -> DataFrame:
        """Rows per staging table over committed loads (or the given ones), 0 when none."""
        records = self.load_records()
        if load_ids is not None:
            records = records.where(F.col("load_id").isin(load_ids))
        tables = self.spark.createDataFrame([(t,) for t in STAGING], "table_name string")
        counts = records.groupBy("table_name").agg(F.sum("rows").alias("_rows"))
        return tables.join(counts, "table_name", "left").select(
            "table_name", F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"))

    # -- loading ---------------------------------------------------------------------------

    def pending_files(self, lines: DataFrame, resume: bool) -> DataFrame:
        routed = file_manifest(lines).where(F.col("table_name").isNotNull()).select("file_path", "table_name")
        if resume:
            done = self.load_records().select("file_path")
            routed = routed.join(done, "file_path", "left_anti")
        return routed

    def write_rows(self, rows: DataFrame, table: str, load_id: str) -> None:
        """Write the rows of ``table`` for load ``load_id`` (not yet visible)."""
        rows.write.mode("overwrite").parquet(f"{self.table_path(table)}/load_id={load_id}")

    def commit_files(self, files: DataFrame, table: str, load_id: str) -> None:
        """Record the files of ``table`` with their row counts; this makes their rows visible."""
        written = self.spark.read.schema(self.stored_schema(table)).parquet(
            f"{self.table_path(table)}/load_id={load_id}")
        counts = written.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
        record = (files.where(F.col("table_name") == table).join(counts, "file_path", "left")
                  .select("file_path", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        record.write.mode("overwrite").parquet(f"{self.root}/{LOADS}/load_id={load_id}/table_name={table}")

    def _append(self, rows_of: dict[str, DataFrame], files: DataFrame, load_id: str) -> None:
        def one(table: str, rows: DataFrame) -> None:
            self.write_rows(rows, table, load_id)
            self.commit_files(files, table, load_id)

        run_together(*[partial(one, table, rows) for table, rows in rows_of.items()])

    def load_folder(self, root: str, resume: bool = False, load_id: str | None = None) -> DataFrame:
        """Append the files of a landing folder, each table read by a split, parallel TSV scan.

        The routed file list (paths only) is gathered on the driver to hand each table's
        files to its scan, as any file source does when it lists its input.
        """
        self.create_tables()
        load_id = load_id or uuid.uuid4().hex
        files = list_landed_files(self.spark, root).where(F.col("table_name").isNotNull())
        if resume:
            files = files.join(self.load_records().select(F.col("file_path").alias("source")), "source", "left_anti")
        listed = files.select("path", "source", "table_name").collect()
        if not listed:
            return self.row_counts([load_id])
        by_table: dict[str, list[str]] = {}
        for row in listed:
            by_table.setdefault(row["table_name"], []).append(row["path"])

        manifest = self.spark.createDataFrame([(r["source"], r["table_name"]) for r in listed],
                                              "file_path string, table_name string")
        self._append({t: scan_tsv(self.spark, paths, t) for t, paths in by_table.items()}, manifest, load_id)
        return self.row_counts([load_id])

    def load(self, lines: DataFrame, resume: bool = False, load_id: str | None = None) -> DataFrame:
        """Append every routed file (or, with ``resume``, every file not yet committed).

        The lines are read once for the list of files and once to split them by table; each
        table then parses its own part.  Returns the rows appended per staging table.
        """
        self.create_tables()
        load_id = load_id or uuid.uuid4().hex
        files = self.pending_files(lines, resume).persist(StorageLevel.MEMORY_AND_DISK)
        if resume:
            lines = lines.join(self.load_records().select("file_path"), "file_path", "left_anti")
        try:
            tables = [r["table_name"] for r in files.select("table_name").distinct().collect()]
            split = data_lines(lines).select(*LINE_COLUMNS, "table_name", "_fields")
            path = new_work_dir(self.spark, "landed_lines")
            split.write.partitionBy("table_name").parquet(path)
            split = self.spark.read.schema(split.schema).parquet(path)
            self._append({t: parse_fields(split.where(F.col("table_name") == t), t) for t in tables}, files, load_id)
        finally:
            files.unpersist()
        return self.row_counts([load_id])
