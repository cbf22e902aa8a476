"""Single cleaning steps applied on their own to a staged table.

Each job runs exactly one operator from :mod:`marquee.operators.cleaning` on the table it
is written for, so the effect of one rule (rows dropped, values changed) can be inspected
and tested in isolation.  The full cleaning chains are in :mod:`marquee.plans.titles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import (
    cast_flags,
    cast_integers,
    collect_by_key,
    distinct_rows,
    drop_columns,
    exclude_value,
    fill_nulls,
    require_not_null,
    require_ordered,
    require_positive,
    require_text,
    select_columns,
    sentinel_to_null,
)
from marquee.plans.sql_text import as_int, reads_nan, unmark
from marquee.plans.titles import OPEN_END_YEAR
from marquee.sources.tables import read_table


def _basics(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "title_basics")


def _years(spark: SparkSession, d: str) -> DataFrame:
    return cast_integers(_basics(spark, d), ["startYear", "endYear"])


def cast_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate titles with the original-title flag as boolean."""
    return cast_flags(read_table(spark, tables_dir, "title_akas"), "isOriginalTitle")


def cast_integers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with start and end year read as int (bad text gives NULL)."""
    return _years(spark, tables_dir)


def fill_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with int years and a missing end year filled as 2200."""
    return fill_nulls(_years(spark, tables_dir), {"endYear": OPEN_END_YEAR})


def sentinel_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate titles with every text value exactly ``\\N`` turned to NULL."""
    return sentinel_to_null(read_table(spark, tables_dir, "title_akas"))


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate titles without the flag, attributes and language columns."""
    return drop_columns(read_table(spark, tables_dir, "title_akas"), ["isOriginalTitle", "attributes", "language"])


def select_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles reduced to the columns the joins publish."""
    return select_columns(_years(spark, tables_dir),
                          ["tconst", "titleType", "primaryTitle", "originalTitle", "startYear", "endYear"])


def require_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with a readable start year and a title type."""
    return require_not_null(_years(spark, tables_dir), ["startYear", "titleType"])


def require_ordered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose start year is strictly before their (filled) end year."""
    return require_ordered(fill_nulls(_years(spark, tables_dir), {"endYear": OPEN_END_YEAR}), "startYear", "endYear")


def require_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose primary and original titles are present and do not read as NaN."""
    return require_text(_basics(spark, tables_dir), ["primaryTitle", "originalTitle"])


def require_positive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose average rating and vote count both exceed zero (NULL fails)."""
    return require_positive(read_table(spark, tables_dir, "title_ratings"), ["averageRating", "numVotes"])


def exclude_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate titles whose type is not exactly ``original`` (NULL types drop too)."""
    return exclude_value(read_table(spark, tables_dir, "title_akas"), "types", "original")


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternate titles with rows equal in all eight columns collapsed (NULLs equal)."""
    return distinct_rows(read_table(spark, tables_dir, "title_akas"))


def collect_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alternate-title id with the sorted list of its types, repeats kept.

    The null marker is read as missing first, so it neither forms a key of its own nor
    appears in a list; a NULL id is a group of its own, and an id whose types are all
    missing gets an empty list.
    """
    akas = sentinel_to_null(read_table(spark, tables_dir, "title_akas"), ["titleId", "types"])
    return collect_by_key(akas, "titleId", "types")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

_YEARS = (f"tconst, titleType, primaryTitle, originalTitle, isAdult, {as_int('startYear')} AS startYear, "
          f"{as_int('endYear')} AS endYear, runtimeMinutes, genres")
_FILLED = (f"tconst, titleType, primaryTitle, originalTitle, isAdult, {as_int('startYear')} AS startYear, "
           f"COALESCE({as_int('endYear')}, {OPEN_END_YEAR}) AS endYear, runtimeMinutes, genres")

CAST_FLAGS_SQL = ("SELECT titleId, ordering, title, region, language, types, attributes, "
                  "CAST(isOriginalTitle AS BOOLEAN) AS isOriginalTitle FROM title_akas")
CAST_INTEGERS_SQL = f"SELECT {_YEARS} FROM title_basics"
FILL_NULLS_SQL = f"SELECT {_FILLED} FROM title_basics"
SENTINEL_TO_NULL_SQL = (f"SELECT {unmark('titleId')} AS titleId, ordering, {unmark('title')} AS title, "
                        f"{unmark('region')} AS region, {unmark('language')} AS language, "
                        f"{unmark('types')} AS types, {unmark('attributes')} AS attributes, isOriginalTitle "
                        "FROM title_akas")
DROP_COLUMNS_SQL = "SELECT titleId, ordering, title, region, types FROM title_akas"
SELECT_COLUMNS_SQL = (f"SELECT tconst, titleType, primaryTitle, originalTitle, {as_int('startYear')} AS startYear, "
                      f"{as_int('endYear')} AS endYear FROM title_basics")
REQUIRE_NOT_NULL_SQL = f"SELECT * FROM (SELECT {_YEARS} FROM title_basics) WHERE startYear IS NOT NULL AND titleType IS NOT NULL"
REQUIRE_ORDERED_SQL = f"SELECT * FROM (SELECT {_FILLED} FROM title_basics) WHERE startYear < endYear"
REQUIRE_TEXT_SQL = (f"SELECT * FROM title_basics WHERE primaryTitle IS NOT NULL AND NOT {reads_nan('primaryTitle')} "
                    f"AND originalTitle IS NOT NULL AND NOT {reads_nan('originalTitle')}")
REQUIRE_POSITIVE_SQL = "SELECT * FROM title_ratings WHERE averageRating > 0 AND numVotes > 0"
EXCLUDE_VALUE_SQL = "SELECT * FROM title_akas WHERE types <> 'original'"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM title_akas"
COLLECT_BY_KEY_SQL = ("SELECT titleId, COALESCE(list_sort(list(types) FILTER (WHERE types IS NOT NULL)), "
                      "CAST([] AS VARCHAR[])) AS types "
                      f"FROM (SELECT {unmark('titleId')} AS titleId, {unmark('types')} AS types FROM title_akas) "
                      "GROUP BY titleId")
