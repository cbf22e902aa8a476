"""Building blocks for the reference SQL kept beside each job.

Every job with an exactly stated result also carries a plain SQL statement (DuckDB
dialect, over the staged tables registered as views under their own names) that computes
the same rows in the most direct way.  The test suite runs both and compares them.  These
helpers spell out the shared parsing rules and cleaned tables once, as SQL text.
"""

from __future__ import annotations

MARKER = r"'\N'"
_EDGE_SPACE = r"'^\s+|\s+$'"
_EDGE_SPACE_CONTROL = r"'^[\s\x00-\x1F\x7F]+|[\s\x00-\x1F\x7F]+$'"


def strip(col: str, controls: bool = False) -> str:
    return f"regexp_replace({col}, {_EDGE_SPACE_CONTROL if controls else _EDGE_SPACE}, '', 'g')"


def as_int(col: str, sql_type: str = "INTEGER", controls: bool = False) -> str:
    t = strip(col, controls)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {sql_type}) END)"


def as_double(col: str) -> str:
    t = strip(col, True)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def reads_nan(col: str) -> str:
    return f"(lower({strip(col)}) = 'nan')"


def unmark(col: str) -> str:
    return f"nullif({col}, {MARKER})"


_VALID_TITLE = (f"startYear IS NOT NULL AND titleType IS NOT NULL AND startYear < endYear "
                f"AND primaryTitle IS NOT NULL AND NOT {reads_nan('primaryTitle')} "
                f"AND originalTitle IS NOT NULL AND NOT {reads_nan('originalTitle')}")

# Cleaned tables as common table expressions; a statement starts with ``WITH`` + these.
CLEANED = f"""
typed_basics AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, CAST(isAdult AS BOOLEAN) AS isAdult,
         {as_int('startYear')} AS startYear, COALESCE({as_int('endYear')}, 2200) AS endYear,
         runtimeMinutes, genres
  FROM title_basics),
clean_basics AS (SELECT * FROM typed_basics WHERE {_VALID_TITLE}),
clean_basics_deduped AS (SELECT DISTINCT * FROM typed_basics WHERE {_VALID_TITLE}),
clean_ratings AS (
  SELECT tconst, averageRating, numVotes FROM title_ratings WHERE averageRating > 0 AND numVotes > 0),
clean_ratings_deduped AS (SELECT DISTINCT * FROM clean_ratings),
akas_flagged AS (
  SELECT DISTINCT titleId, ordering, title, region, language, types, attributes,
         CAST(isOriginalTitle AS BOOLEAN) AS isOriginalTitle
  FROM title_akas),
clean_akas AS (
  SELECT {unmark('titleId')} AS titleId, list_sort(list(types)) AS types
  FROM akas_flagged
  WHERE types IS NOT NULL AND types <> {MARKER} AND types <> 'original'
  GROUP BY 1),
akas_unmarked AS (
  SELECT DISTINCT {unmark('titleId')} AS titleId, ordering, {unmark('title')} AS title,
         {unmark('region')} AS region, {unmark('language')} AS language, {unmark('types')} AS types,
         {unmark('attributes')} AS attributes, isOriginalTitle
  FROM title_akas),
clean_names AS (
  SELECT DISTINCT {unmark('nconst')} AS nconst, {unmark('primaryName')} AS primaryName, birthYear, deathYear,
         {unmark('primaryProfession')} AS primaryProfession, {unmark('knownForTitles')} AS knownForTitles
  FROM name_basics),
clean_principals AS (
  SELECT DISTINCT {unmark('tconst')} AS tconst, ordering, {unmark('nconst')} AS nconst,
         {unmark('category')} AS category, {unmark('job')} AS job, {unmark('characters')} AS characters
  FROM title_principals),
basics_ratings AS (
  SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.startYear, b.endYear,
         r.averageRating, r.numVotes
  FROM clean_basics b JOIN clean_ratings r ON b.tconst = r.tconst),
snapshot_versions AS (
  SELECT tconst, snapshot_ts, averageRating, numVotes, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, snapshot_ts
                                 ORDER BY loaded_at DESC, numVotes DESC, averageRating DESC) AS rn
    FROM rating_updates WHERE averageRating > 0 AND numVotes > 0) WHERE rn = 1)
"""


def with_cleaned(body: str) -> str:
    """A full statement: the cleaned tables, then ``body`` (a SELECT)."""
    return f"WITH {CLEANED.strip()}\n{body.strip()}"


# Routing of landed files and their data lines.
ROUTE = ("list_filter(list_transform(string_split(file_path, '/'), "
         "lambda s: split_part(s, '.', 1) || '_' || split_part(s, '.', 2)), "
         "lambda x: x IN ('title_basics', 'title_akas', 'title_ratings', 'name_basics', 'title_principals'))[1]")

LANDED = f"""
routed AS (SELECT *, {ROUTE} AS table_name FROM tsv_lines),
data_lines AS (
  SELECT file_path, line_no, table_name, string_split(line, chr(9)) AS f
  FROM routed WHERE table_name IS NOT NULL AND line_no <> 1 AND line <> '')
"""


def with_landed(body: str) -> str:
    return f"WITH {LANDED.strip()}\n{body.strip()}"


def field_text(i: int) -> str:
    return f"(CASE WHEN f[{i}] IS NULL THEN '' WHEN f[{i}] = {MARKER} THEN NULL ELSE f[{i}] END)"


def field_int(i: int, sql_type: str = "INTEGER") -> str:
    return as_int(f"f[{i}]", sql_type, controls=True)


def field_double(i: int) -> str:
    return as_double(f"f[{i}]")
