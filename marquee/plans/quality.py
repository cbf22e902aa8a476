"""Data-quality reports over the staged tables: profiles, repeats, conflicts and orphans.

Orphan checks aggregate the referencing side per id *before* the anti-join, so a hot id
(the host credited on a tenth of all rows) reaches the join as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NULL_MARKER
from marquee.plans.sql_text import MARKER, with_cleaned
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.schemas import STAGING
from marquee.sources.tables import read_table


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, null markers, empty texts and distinct non-NULL values.

    The table is unpivoted to (column, value-as-text) and counted per distinct value first;
    that partial aggregate is what crosses the shuffle, and the per-column figures are sums
    over it.  Text forms keep distinctness for the integer, tinyint and double columns.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = df.columns
    long_form = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in cols])).alias("_v")).select("_v.*")
    per_value = long_form.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    v = F.col("value")
    text = F.col("is_text")
    profile = per_value.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(text & (v == NULL_MARKER), n).otherwise(0)).alias("markers"),
        F.sum(F.when(text & (v == ""), n).otherwise(0)).alias("empties"),
        F.count(v).alias("distinct_values"))
    # An empty table has its columns too.
    known = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return known.join(profile, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c)
          for c in ("rows", "nulls", "markers", "empties", "distinct_values")])


def duplicate_summary(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows and distinct first-column ids of one table."""
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(first).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_id.agg(F.sum("_rows").cast("long").alias("rows"),
                      F.sum("_distinct").cast("long").alias("distinct_rows"),
                      F.count(first).cast("long").alias("distinct_ids")).select(
        F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        "distinct_ids")


def conflicting_title_rows(basics: DataFrame) -> DataFrame:
    per_row = basics.groupBy(*basics.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("tconst").agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("rows"))
            .where(F.col("versions") >= 2))


def orphan_ratings(ratings: DataFrame, basics: DataFrame) -> DataFrame:
    per_id = ratings.groupBy("tconst").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.join(basics.select("tconst"), "tconst", "left_anti")


def orphan_principals(principals: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    titles = (principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("rows"))
              .join(basics.select("tconst"), "tconst", "left_anti")
              .select(F.lit("title").alias("kind"), F.col("tconst").alias("id"), "rows"))
    people = (principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("rows"))
              .join(names.select("nconst"), "nconst", "left_anti")
              .select(F.lit("person").alias("kind"), F.col("nconst").alias("id"), "rows"))
    return titles.unionByName(people)


def unrated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    per_id = clean_basics(basics).groupBy("tconst").agg(F.count(F.lit(1)).alias("basics_rows"))
    return per_id.join(clean_ratings(ratings).select("tconst"), "tconst", "left_anti")


# ---------------------------------------------------------------------------------------
# Jobs


def _staged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in STAGING}


def data_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [column_profile(name, df) for name, df in _staged(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [duplicate_summary(name, df) for name, df in _staged(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def conflicting_title_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_title_rows(read_table(spark, tables_dir, "title_basics"))


def orphan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(read_table(spark, tables_dir, "title_ratings"), read_table(spark, tables_dir, "title_basics"))


def orphan_principals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_principals(read_table(spark, tables_dir, "title_principals"),
                             read_table(spark, tables_dir, "title_basics"),
                             read_table(spark, tables_dir, "name_basics"))


def unrated_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unrated_titles(read_table(spark, tables_dir, "title_basics"), read_table(spark, tables_dir, "title_ratings"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.


def _profile_select(table: str, col: str, is_text: bool) -> str:
    text_counts = (f"count(*) FILTER (WHERE \"{col}\" = {MARKER}), count(*) FILTER (WHERE \"{col}\" = '')"
                   if is_text else "0, 0")
    return (f"SELECT '{table}', '{col}', count(*), count(*) - count(\"{col}\"), {text_counts}, "
            f"count(DISTINCT \"{col}\") FROM {table}")


DATA_QUALITY_PROFILE_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL ".join(
        _profile_select(t, f.name, isinstance(f.dataType, T.StringType))
        for t, schema in STAGING.items() for f in schema.fields)
    + "\n) AS p(table_name, column_name, rows, nulls, markers, empties, distinct_values)")

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(DISTINCT {s.fields[0].name}) FROM {t}) AS distinct_ids"
    for t, s in STAGING.items())

CONFLICTING_TITLE_ROWS_SQL = """
SELECT tconst, count(DISTINCT (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
                               runtimeMinutes, genres)) AS versions, count(*) AS rows
FROM title_basics GROUP BY tconst
HAVING count(DISTINCT (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
                       runtimeMinutes, genres)) >= 2"""

ORPHAN_RATINGS_SQL = """
SELECT tconst, count(*) AS rows FROM title_ratings
WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
GROUP BY tconst"""

ORPHAN_PRINCIPALS_SQL = """
SELECT 'title' AS kind, tconst AS id, count(*) AS rows FROM title_principals
WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) GROUP BY tconst
UNION ALL
SELECT 'person', nconst, count(*) FROM title_principals
WHERE nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL) GROUP BY nconst"""

UNRATED_TITLES_SQL = with_cleaned("""
SELECT tconst, count(*) AS basics_rows FROM clean_basics
WHERE tconst NOT IN (SELECT tconst FROM clean_ratings) GROUP BY tconst""")
