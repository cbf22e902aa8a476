"""Landed tab-separated files: routing, positional parsing and bad-line detection.

Landed files arrive as lines (``file_path``, ``line_no``, ``line``), either already
captured in a table or read from a landing folder with :func:`read_landing_folder`.  A file
routes to the staging table named by the first path segment of the form ``A.B...`` whose
``A_B`` is a staging table (``title.basics.tsv`` -> ``title_basics``); other files load
nowhere.  Line 1 of each file is its header and empty lines carry no row.

Parsing binds fields by position, with no quoting: a ``"`` is text.  The null marker
``\\N`` becomes NULL; a missing text field becomes empty text and a missing number NULL;
numbers parse only when the trimmed field is a plain integer (or decimal, for ratings)
within the column's range.  Text keeps every character, a trailing carriage return
included.  Every step is a per-line expression, so parsing is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import (
    NULL_MARKER,
    parse_decimal,
    parse_int,
    parse_tinyint,
    regex_literal,
    route_table_name,
)
from marquee.schemas import STAGING

LINE_COLUMNS = ["file_path", "line_no"]


def with_routes(lines: DataFrame) -> DataFrame:
    return lines.withColumn("table_name", route_table_name("file_path"))


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: its staging table (or NULL) and its number of lines."""
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return with_routes(per_file).select("file_path", "table_name", "lines")


def data_lines(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Routed lines that carry a row: not a file's first line, not empty."""
    routed = with_routes(lines).where(F.col("table_name").isNotNull() & (F.col("line_no") != 1)
                                      & (F.col("line") != ""))
    if table is not None:
        routed = routed.where(F.col("table_name") == table)
    return routed.withColumn("_fields", F.split(F.col("line"), "\t", -1))


def _field_value(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(field.isNull(), F.lit("")).when(field != NULL_MARKER, field)
    if isinstance(dtype, T.IntegerType):
        return parse_int(field, controls=True)
    if isinstance(dtype, T.ByteType):
        return parse_tinyint(field, controls=True)
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(field, controls=True)
    raise TypeError(f"no landed-field rule for {dtype}")


def parse_fields(df: DataFrame, table: str) -> DataFrame:
    """Bind the ``_fields`` array of each line to the columns of ``table`` by position."""
    schema = STAGING[table]
    cols = [_field_value(F.try_element_at("_fields", F.lit(i + 1)), f.dataType).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return df.select(*LINE_COLUMNS, *cols)


def parse_landed(lines: DataFrame, table: str) -> DataFrame:
    """Typed staging rows of ``table`` from its routed data lines, keeping file and line."""
    return parse_fields(data_lines(lines, table), table)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Data lines of all tables with their ``reason`` for not fitting the table, NULL if they do."""
    df = data_lines(lines)
    expected = F.lit(None).cast("int")
    numeric_bad = F.lit(False)
    for table, schema in STAGING.items():
        is_table = F.col("table_name") == table
        expected = F.when(is_table, F.lit(len(schema.fields))).otherwise(expected)
        for i, f in enumerate(schema.fields):
            if isinstance(f.dataType, T.StringType):
                continue
            raw = F.try_element_at("_fields", F.lit(i + 1))
            unreadable = (raw != NULL_MARKER) & (raw != "") & _field_value(raw, f.dataType).isNull()
            numeric_bad = numeric_bad | (is_table & F.coalesce(unreadable, F.lit(False)))
    reason = (F.when(F.size("_fields") != expected, F.lit("field_count"))
              .when(numeric_bad, F.lit("bad_number")))
    return df.withColumn("reason", reason).select("file_path", "line_no", "table_name", "reason", "_fields")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count, or a numeric field, does not fit their staging table."""
    return judged_lines(lines).where(F.col("reason").isNotNull()).drop("_fields")


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under a landing folder with its size and the staging table it routes to.

    The listing is a file-source scan that reads no file content; routing uses the path
    below ``root``.  ``source`` spells the path as scans report it, with a space as ``%20``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", F.col("_metadata.file_path").alias("source")))
    prefix = root.rstrip("/").split("://")[-1].lstrip("/") + "/"
    relative = F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + regex_literal(prefix), "")
    return files.select(relative.alias("file_path"), "path", "source", "length",
                        route_table_name(relative).alias("table_name"))


def scan_tsv(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Read landed tab-separated files of ``table`` directly, as a split, parallel scan.

    Lines follow the rules of :func:`parse_landed`: a file's first line is its header, empty
    lines carry no row, and a line of tabs alone is a row of empty fields.  The first line is
    the first that the scan numbers in the part at the file's start; a scan of the same files
    numbers its lines alike each time, so the numbers of the headers, one for each file, tell
    which lines to leave out.
    """
    paths = [paths] if isinstance(paths, str) else paths
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"), F.lit(None).cast("long").alias("line_no"),
        F.split("value", "\t", -1).alias("_fields"))
    headers = lines.groupBy("file_path").agg(F.min(F.when(F.col("_start") == 0, F.col("_line"))).alias("_line"))
    rows = lines.join(headers.select("_line"), "_line", "left_anti").where(F.col("_fields") != F.array(F.lit("")))
    return parse_fields(rows, table)
