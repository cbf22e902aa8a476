"""The collaboration network: people linked through titles they are credited on together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import (
    co_occurrence_pairs,
    connected_components,
    credit_edges,
    hops_from,
    weighted_page_rank,
)
from marquee.sources.tables import read_table

HOST = "nm00000007"


def collaboration_pairs(principals: DataFrame, min_shared: int = 2) -> DataFrame:
    return co_occurrence_pairs(credit_edges(principals), min_shared=min_shared)


def collaboration_components(principals: DataFrame) -> DataFrame:
    return connected_components(credit_edges(principals))


def separation_from(principals: DataFrame, source: str = HOST) -> DataFrame:
    return hops_from(credit_edges(principals), source).select("nconst", F.col("hops").cast("int"))


def person_rank(principals: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Random-walk rank per person; stopping at a largest relative step of ``tolerance``
    bounds the remaining relative error by about ``tolerance * 0.85 / 0.15`` (under 0.1%)."""
    return weighted_page_rank(credit_edges(principals), damping=damping, tolerance=tolerance)


def _credits(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "title_principals")


def collaboration_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaboration_pairs(_credits(spark, tables_dir))


def collaboration_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaboration_components(_credits(spark, tables_dir))


def separation_from_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return separation_from(_credits(spark, tables_dir))


def person_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_rank(_credits(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

COLLABORATION_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared
FROM e a JOIN e b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY 1, 2 HAVING count(*) >= 2"""
