"""Explicit schemas of the staged tables and column orders of the published datasets.

Staged tables keep the column names and order of the landed tab-separated files.  Every
column is nullable: nothing upstream declares a key or NOT NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, B, D, L, TS = T.StringType(), T.IntegerType(), T.ByteType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TITLE_BASICS = _schema(("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
                       ("isAdult", I), ("startYear", S), ("endYear", S), ("runtimeMinutes", I),
                       ("genres", S))
TITLE_RATINGS = _schema(("tconst", S), ("averageRating", D), ("numVotes", I))
TITLE_AKAS = _schema(("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
                     ("types", S), ("attributes", S), ("isOriginalTitle", B))
NAME_BASICS = _schema(("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I),
                      ("primaryProfession", S), ("knownForTitles", S))
TITLE_PRINCIPALS = _schema(("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
                           ("characters", S))
TSV_LINES = _schema(("file_path", S), ("line_no", L), ("line", S))
RATING_UPDATES = _schema(("tconst", S), ("averageRating", D), ("numVotes", I), ("snapshot_ts", TS),
                         ("loaded_at", TS))

# The five staging tables that landed files load into, keyed by table name.
STAGING = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_akas": TITLE_AKAS,
    "name_basics": NAME_BASICS,
    "title_principals": TITLE_PRINCIPALS,
}
ALL_TABLES = dict(STAGING, tsv_lines=TSV_LINES, rating_updates=RATING_UPDATES)

# Published datasets: column order and the column their folders are laid out by.
CLEAN_BASICS_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                        "endYear", "runtimeMinutes", "genres"]
CLEAN_BASICS = _schema(("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
                       ("isAdult", T.BooleanType()), ("startYear", I), ("endYear", I),
                       ("runtimeMinutes", I), ("genres", S))
CLEAN_RATINGS = TITLE_RATINGS
CLEAN_AKAS = _schema(("titleId", S), ("types", T.ArrayType(S, True)))
BASICS_RATINGS = _schema(("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
                         ("startYear", I), ("endYear", I), ("averageRating", D), ("numVotes", I))
BASICS_AKAS = _schema(("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
                      ("startYear", I), ("endYear", I), ("types", T.ArrayType(S, True)))
BASICS_AKAS_RATINGS = _schema(("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
                              ("startYear", I), ("endYear", I), ("averageRating", D), ("numVotes", I),
                              ("types", T.ArrayType(S, True)))

# name -> (schema, partition column or None)
PUBLISHED = {
    "basics": (CLEAN_BASICS, "titleType"),
    "ratings": (CLEAN_RATINGS, None),
    "akas": (CLEAN_AKAS, None),
    "basics_ratings": (BASICS_RATINGS, "titleType"),
    "basics_akas": (BASICS_AKAS, "titleType"),
    "basics_akas_ratings": (BASICS_AKAS_RATINGS, "titleType"),
}
