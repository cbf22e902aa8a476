"""Landed-file jobs: manifest, positional parsing, bad-line quarantine and staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.sql_text import MARKER, field_double, field_int, field_text, with_landed
from marquee.schemas import STAGING
from marquee.session import new_work_dir
from marquee.sources.landed import bad_lines, file_manifest, parse_landed
from marquee.sources.parquet import publish
from marquee.sources.staging import StagingWarehouse
from marquee.sources.tables import read_table


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "tsv_lines")


def landed_file_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_manifest(_lines(spark, tables_dir))


def parse_title_basics_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landed(_lines(spark, tables_dir), "title_basics")


def parse_title_ratings_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landed(_lines(spark, tables_dir), "title_ratings")


def parse_title_akas_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landed(_lines(spark, tables_dir), "title_akas")


def parse_name_basics_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landed(_lines(spark, tables_dir), "name_basics")


def parse_title_principals_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landed(_lines(spark, tables_dir), "title_principals")


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that do not fit their staging table to a quarantine table."""
    bad = bad_lines(_lines(spark, tables_dir))
    path = f"{new_work_dir(spark, 'bad_lines')}/bad_lines"
    publish(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def ingest_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every routed landed file into a fresh staging warehouse; rows appended per table."""
    warehouse = StagingWarehouse(spark, new_work_dir(spark, "staging"))
    return warehouse.load(_lines(spark, tables_dir))


def staged_row_counts(warehouse: StagingWarehouse) -> DataFrame:
    """Committed rows per staging table, counted from the tables themselves."""
    parts = [warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in STAGING]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

LANDED_FILE_MANIFEST_SQL = with_landed("SELECT file_path, table_name, count(*) AS lines FROM routed GROUP BY 1, 2")


def parse_select(table: str) -> str:
    cols = []
    for i, f in enumerate(STAGING[table].fields, start=1):
        if isinstance(f.dataType, T.StringType):
            expr = field_text(i)
        elif isinstance(f.dataType, T.DoubleType):
            expr = field_double(i)
        else:
            expr = field_int(i, "TINYINT" if isinstance(f.dataType, T.ByteType) else "INTEGER")
        cols.append(f"{expr} AS \"{f.name}\"")
    return f"SELECT file_path, line_no, {', '.join(cols)} FROM data_lines WHERE table_name = '{table}'"


PARSE_TITLE_BASICS_LINES_SQL = with_landed(parse_select("title_basics"))
PARSE_TITLE_RATINGS_LINES_SQL = with_landed(parse_select("title_ratings"))
PARSE_TITLE_AKAS_LINES_SQL = with_landed(parse_select("title_akas"))
PARSE_NAME_BASICS_LINES_SQL = with_landed(parse_select("name_basics"))
PARSE_TITLE_PRINCIPALS_LINES_SQL = with_landed(parse_select("title_principals"))

INGESTED_ROWS_SQL = with_landed("""
SELECT t.table_name, count(d.table_name) AS rows
FROM (VALUES ('title_basics'), ('title_ratings'), ('title_akas'), ('name_basics'), ('title_principals'))
     AS t(table_name)
LEFT JOIN data_lines d ON d.table_name = t.table_name
GROUP BY t.table_name""")


def bad_line_select() -> str:
    expected = " ".join(f"WHEN '{t}' THEN {len(s.fields)}" for t, s in STAGING.items())
    checks = []
    for t, s in STAGING.items():
        for i, f in enumerate(s.fields, start=1):
            if isinstance(f.dataType, T.StringType):
                continue
            parsed = (field_double(i) if isinstance(f.dataType, T.DoubleType)
                      else field_int(i, "TINYINT" if isinstance(f.dataType, T.ByteType) else "INTEGER"))
            checks.append(f"(table_name = '{t}' AND f[{i}] <> {MARKER} AND f[{i}] <> '' AND {parsed} IS NULL)")
    return f"""
SELECT file_path, line_no, table_name,
       CASE WHEN len(f) <> (CASE table_name {expected} END) THEN 'field_count' ELSE 'bad_number' END AS reason
FROM data_lines
WHERE len(f) <> (CASE table_name {expected} END) OR {' OR '.join(checks)}"""


QUARANTINE_BAD_LINES_SQL = with_landed(bad_line_select())
