"""Cleaning of titles, ratings and alternate titles, and the three title joins.

The cleaning rules keep the order in which they were first specified, because the order
changes results:

* basics: flags and years are cast, a missing end year becomes 2200, then rows need a
  start year, a title type, ``startYear < endYear`` and two readable titles.  Exact repeats
  are kept unless ``dedupe=True`` (they then collapse after the casts and the fill).
* ratings: both measures must be positive; repeats kept unless ``dedupe=True``.
* alternate titles: the flag is cast to boolean *before* whole-row deduplication (so
  flag 1 and 2 merge), the null marker is removed *after* it (so ``\\N`` and NULL rows both
  count), untyped and ``original`` rows drop, and the remaining types are listed per title.

Joins are inner equi-joins on the title id; repeated rows multiply, as they do in any
relational join.  No side is broadcast by hint: all three inputs grow with the catalogue,
and adaptive execution picks a broadcast at run time when a side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import (
    cast_flags,
    cast_integers,
    collect_by_key,
    distinct_rows,
    exclude_value,
    fill_nulls,
    quarantine_nulls,
    require_not_null,
    require_ordered,
    require_positive,
    require_text,
    sentinel_to_null,
)
from marquee.schemas import (
    BASICS_AKAS,
    BASICS_AKAS_RATINGS,
    BASICS_RATINGS,
    CLEAN_AKAS,
    CLEAN_BASICS,
    CLEAN_BASICS_COLUMNS,
    CLEAN_RATINGS,
)
from marquee.plans.sql_text import with_cleaned
from marquee.session import new_work_dir
from marquee.sources.parquet import publish, read_published
from marquee.sources.tables import read_table

OPEN_END_YEAR = 2200


def typed_basics(basics: DataFrame, open_end_year: int = OPEN_END_YEAR) -> DataFrame:
    """Casts and end-year fill shared by the clean rows and the quarantine."""
    df = cast_flags(basics, "isAdult")
    df = cast_integers(df, ["startYear", "endYear"])
    df = fill_nulls(df, {"endYear": open_end_year})
    return df.select(*CLEAN_BASICS_COLUMNS)


def clean_basics(basics: DataFrame, open_end_year: int = OPEN_END_YEAR, dedupe: bool = False) -> DataFrame:
    """Valid titles.  With ``dedupe`` exact repeats collapse right after the casts and fill."""
    df = typed_basics(basics, open_end_year)
    if dedupe:
        df = distinct_rows(df)
    df = require_not_null(df, ["startYear", "titleType"])
    df = require_ordered(df, "startYear", "endYear")
    return require_text(df, ["primaryTitle", "originalTitle"])


def quarantine_missing_start(basics: DataFrame, open_end_year: int = OPEN_END_YEAR) -> DataFrame:
    """Rows set aside because their start year is missing or unreadable; with the rows that
    have one, they split the input exactly."""
    return quarantine_nulls(typed_basics(basics, open_end_year), "startYear")


def clean_ratings(ratings: DataFrame, dedupe: bool = False) -> DataFrame:
    df = require_positive(ratings.select("tconst", "averageRating", "numVotes"), ["averageRating", "numVotes"])
    return distinct_rows(df) if dedupe else df


def clean_akas(akas: DataFrame) -> DataFrame:
    """Per title id, the sorted list of its remaining alternate-title types."""
    return collect_by_key(typed_akas(distinct_rows(cast_flags(akas, "isOriginalTitle"))).select("titleId", "types"),
                          "titleId", "types")


def typed_akas(akas: DataFrame) -> DataFrame:
    """Alternate titles that have a type, and not only that of the original, out of rows that
    are distinct already."""
    df = sentinel_to_null(akas)
    df = require_not_null(df, "types")
    return exclude_value(df, "types", "original")


_TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "startYear", "endYear"]


def join_basics_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    return (basics.select(*_TITLE_COLUMNS)
            .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner")
            .select(*BASICS_RATINGS.fieldNames()))


def join_basics_akas(basics: DataFrame, akas: DataFrame) -> DataFrame:
    return (basics.select(*_TITLE_COLUMNS)
            .join(akas.select(F.col("titleId").alias("tconst"), "types"), "tconst", "inner")
            .select(*BASICS_AKAS.fieldNames()))


def join_basics_akas_ratings(basics: DataFrame, akas: DataFrame, ratings: DataFrame) -> DataFrame:
    return (basics.select(*_TITLE_COLUMNS)
            .join(akas.select(F.col("titleId").alias("tconst"), "types"), "tconst", "inner")
            .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner")
            .select(*BASICS_AKAS_RATINGS.fieldNames()))


# ---------------------------------------------------------------------------------------
# Jobs: read staged tables, compute, publish, and return the published rows.


def _publish_and_read(spark: SparkSession, df: DataFrame, job: str, schema, partition_by=None) -> DataFrame:
    path = f"{new_work_dir(spark, job)}/{job}"
    publish(df, path, partition_by)
    return read_published(spark, path, schema, partition_by)


def clean_basics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid titles laid out by title type and return them."""
    df = clean_basics(read_table(spark, tables_dir, "title_basics"))
    return _publish_and_read(spark, df, "basics", CLEAN_BASICS, "titleType")


def clean_basics_deduped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_basics(read_table(spark, tables_dir, "title_basics"), dedupe=True)


def quarantine_missing_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_missing_start(read_table(spark, tables_dir, "title_basics"))


def clean_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_ratings(read_table(spark, tables_dir, "title_ratings"))
    return _publish_and_read(spark, df, "ratings", CLEAN_RATINGS)


def clean_ratings_deduped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, tables_dir, "title_ratings"), dedupe=True)


def clean_akas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_akas(read_table(spark, tables_dir, "title_akas"))
    return _publish_and_read(spark, df, "akas", CLEAN_AKAS)


def basics_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = join_basics_ratings(clean_basics(read_table(spark, tables_dir, "title_basics")),
                             clean_ratings(read_table(spark, tables_dir, "title_ratings")))
    return _publish_and_read(spark, df, "basics_ratings", BASICS_RATINGS, "titleType")


def basics_akas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = join_basics_akas(clean_basics(read_table(spark, tables_dir, "title_basics")),
                          clean_akas(read_table(spark, tables_dir, "title_akas")))
    return _publish_and_read(spark, df, "basics_akas", BASICS_AKAS, "titleType")


def basics_akas_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = join_basics_akas_ratings(clean_basics(read_table(spark, tables_dir, "title_basics")),
                                  clean_akas(read_table(spark, tables_dir, "title_akas")),
                                  clean_ratings(read_table(spark, tables_dir, "title_ratings")))
    return _publish_and_read(spark, df, "basics_akas_ratings", BASICS_AKAS_RATINGS, "titleType")


def basics_akas_ratings_deduped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_basics_akas_ratings(clean_basics(read_table(spark, tables_dir, "title_basics"), dedupe=True),
                                    clean_akas(read_table(spark, tables_dir, "title_akas")),
                                    clean_ratings(read_table(spark, tables_dir, "title_ratings"), dedupe=True))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

CLEAN_BASICS_SQL = with_cleaned("SELECT * FROM clean_basics")
CLEAN_BASICS_DEDUPED_SQL = with_cleaned("SELECT * FROM clean_basics_deduped")
QUARANTINE_MISSING_START_SQL = with_cleaned("SELECT * FROM typed_basics WHERE startYear IS NULL")
CLEAN_RATINGS_SQL = with_cleaned("SELECT * FROM clean_ratings")
CLEAN_RATINGS_DEDUPED_SQL = with_cleaned("SELECT * FROM clean_ratings_deduped")
CLEAN_AKAS_SQL = with_cleaned("SELECT * FROM clean_akas")
BASICS_RATINGS_SQL = with_cleaned("SELECT * FROM basics_ratings")
BASICS_AKAS_SQL = with_cleaned("""
SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.startYear, b.endYear, a.types
FROM clean_basics b JOIN clean_akas a ON a.titleId = b.tconst""")
_TRIPLE_SQL = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.startYear, b.endYear,
       r.averageRating, r.numVotes, a.types
FROM {basics} b JOIN clean_akas a ON a.titleId = b.tconst JOIN {ratings} r ON r.tconst = b.tconst"""
BASICS_AKAS_RATINGS_SQL = with_cleaned(_TRIPLE_SQL.format(basics="clean_basics", ratings="clean_ratings"))
BASICS_AKAS_RATINGS_DEDUPED_SQL = with_cleaned(
    _TRIPLE_SQL.format(basics="clean_basics_deduped", ratings="clean_ratings_deduped"))
