"""Approximate answers with stated error bounds, computed in one pass with mergeable sketches.

* distinct people per title type: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation, well inside a 5% bound;
* runtime quantiles: Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  10,000, i.e. a rank error of at most 0.0001;
* frequent people: the credit count per person is itself a partial aggregate, so the
  reported counts are exact and the heavy-hitter threshold is applied to exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.titles import clean_basics
from marquee.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_people_per_type(basics: DataFrame, principals: DataFrame, rsd: float = 0.01) -> DataFrame:
    typed = clean_basics(basics).select("tconst", "titleType").distinct()
    credited = principals.select("tconst", "nconst").join(typed, "tconst", "inner")
    people = credited.groupBy("titleType").agg(F.approx_count_distinct("nconst", rsd).alias("_p"))
    everyone = typed.select("titleType").distinct()
    return everyone.join(people, "titleType", "left").select(
        "titleType", F.coalesce("_p", F.lit(0)).cast("double").alias("people"))


def approx_runtime_quantiles(basics: DataFrame, accuracy: int = 10000) -> DataFrame:
    rt = F.col("runtimeMinutes")
    timed = clean_basics(basics, dedupe=True).where(rt.isNotNull())
    agg = timed.groupBy("titleType").agg(F.count(F.lit(1)).alias("timed_rows"),
                                         F.percentile_approx(rt, list(QUANTILES), accuracy).alias("_q"))
    return agg.select("titleType", "timed_rows", *[F.col("_q")[i].cast("int").alias(name)
                                                   for i, name in enumerate(("p50", "p90", "p99"))])


def frequent_people(principals: DataFrame, support: float = 0.01) -> DataFrame:
    per_person = principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("_c"))
    total = principals.agg(F.count(F.lit(1)).alias("n"))
    return (per_person.where(F.col("_c") >= F.lit(support) * total.scalar())
            .select("nconst", F.col("_c").cast("double").alias("credits")))


def approx_distinct_people_per_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_people_per_type(read_table(spark, tables_dir, "title_basics"),
                                           read_table(spark, tables_dir, "title_principals"))


def approx_runtime_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_runtime_quantiles(read_table(spark, tables_dir, "title_basics"))


def frequent_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_people(read_table(spark, tables_dir, "title_principals"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.
# Exact counts: the job reports exact values, so the result set is determined.

FREQUENT_PEOPLE_SQL = """
SELECT nconst, CAST(count(*) AS DOUBLE) AS credits FROM title_principals GROUP BY nconst
HAVING count(*) >= 0.01 * (SELECT count(*) FROM title_principals)"""
