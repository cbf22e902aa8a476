"""Catalogue reports: genres, years, runtimes, alternate-title types, rankings and rollups.

Per-type rankings never sort a whole title type in one task (the largest type holds over
half of all titles): top-k is salted and two-phase, and rating ranks come from a
histogram of distinct ratings per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import NULL_MARKER, normalise_text
from marquee.operators.cleaning import distinct_rows, sentinel_to_null
from marquee.operators.ranking import rank_by_histogram, stratified_sample, top_k_per_group
from marquee.plans.people import clean_principals
from marquee.plans.sql_text import MARKER, with_cleaned
from marquee.plans.titles import clean_akas, clean_basics, clean_ratings, join_basics_ratings
from marquee.sources.tables import read_table

MAIN_CATEGORIES = ("actor", "actress", "self", "director", "writer", "producer")
SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def _genre_rows(df: DataFrame) -> DataFrame:
    g = F.col("genres")
    return (df.where(g.isNotNull() & (g != NULL_MARKER))
            .withColumn("genre", F.explode(F.split(g, ",", -1))))


def genre_title_counts(basics: DataFrame) -> DataFrame:
    return (_genre_rows(clean_basics(basics)).groupBy("genre", "titleType")
            .agg(F.count_distinct("tconst").alias("titles")))


def genre_rating_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    pairs = (clean_basics(basics, dedupe=True).select("tconst", "genres")
             .join(clean_ratings(ratings, dedupe=True), "tconst", "inner"))
    combos = _genre_rows(pairs).select("genre", "tconst", "averageRating", "numVotes").distinct()
    return combos.groupBy("genre").agg(
        F.count_distinct("tconst").alias("titles"),
        F.sum("numVotes").cast("long").alias("votes"),
        (F.sum(F.col("averageRating") * F.col("numVotes")) / F.sum("numVotes")).alias("weighted_rating"))


def titles_per_year(basics: DataFrame) -> DataFrame:
    return clean_basics(basics).groupBy("startYear", "titleType").agg(
        F.count_distinct("tconst").alias("titles"), F.count(F.lit(1)).alias("rows"))


def top_rated_per_type(basics: DataFrame, ratings: DataFrame, k: int = 10, min_votes: int = 1000) -> DataFrame:
    candidates = (join_basics_ratings(clean_basics(basics), clean_ratings(ratings))
                  .where(F.col("numVotes") >= min_votes)
                  .select("tconst", "titleType", "primaryTitle", "averageRating", "numVotes").distinct())
    order = [F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst").asc(),
             F.col("primaryTitle").asc()]
    top = top_k_per_group(candidates, ["titleType"], order, k, salt_cols=["tconst"])
    return top.select("titleType", F.col("rank").cast("int"), "tconst", "primaryTitle", "averageRating", "numVotes")


def rating_rank_within_type(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    candidates = (join_basics_ratings(clean_basics(basics), clean_ratings(ratings))
                  .select("tconst", "titleType", "averageRating", "numVotes").distinct())
    ranked = rank_by_histogram(candidates, ["titleType"], "averageRating", "rating_rank", "_n")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("rating_rank") - 1).cast("double") / (F.col("_n") - 1))
    return ranked.select("tconst", "titleType", "averageRating", "numVotes", "rating_rank", pct.alias("percentile"))


def akas_region_language_counts(akas: DataFrame) -> DataFrame:
    rows = distinct_rows(sentinel_to_null(akas))
    return rows.groupBy("region", "language").agg(F.count(F.lit(1)).alias("aliases"),
                                                  F.count_distinct("titleId").alias("titles"))


def alias_type_counts(akas: DataFrame) -> DataFrame:
    per_list = (clean_akas(akas).select("titleId", F.explode("types").alias("type"))
                .groupBy("type", "titleId").agg(F.count(F.lit(1)).alias("_n")))
    return per_list.groupBy("type").agg(F.sum("_n").cast("long").alias("occurrences"),
                                        F.count(F.lit(1)).alias("titles"))


def original_flag_mismatch(akas: DataFrame) -> DataFrame:
    rows = distinct_rows(sentinel_to_null(akas))
    flag, types = F.col("isOriginalTitle"), F.col("types")
    mismatch = ((flag != 0) & (types != "original")) | ((types == "original") & (flag == 0))
    return rows.where(mismatch).select("titleId", "ordering", "types", "isOriginalTitle").distinct()


def runtime_summary_by_type(basics: DataFrame) -> DataFrame:
    rt = F.col("runtimeMinutes")
    return clean_basics(basics, dedupe=True).groupBy("titleType").agg(
        F.count_distinct("tconst").alias("titles"), F.count(rt).alias("timed_rows"),
        F.min(rt).alias("min_runtime"), F.max(rt).alias("max_runtime"), F.avg(rt).alias("mean_runtime"))


def open_series(basics: DataFrame, open_end_year: int = 2200) -> DataFrame:
    return (clean_basics(basics, open_end_year)
            .where(F.col("titleType").isin(*SERIES_TYPES) & (F.col("endYear") == open_end_year))
            .select("tconst", "titleType", "primaryTitle", "startYear").distinct())


def credits_by_category_pivot(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Credit counts per title type, one column per main category plus ``other``.

    A fixed-column pivot written as conditional counts: one aggregation, no pivot-value
    discovery job, and NULL categories land in ``other``.
    """
    typed = clean_basics(basics).select("tconst", "titleType").distinct()
    credits = clean_principals(principals).select("tconst", "category", F.lit(True).alias("_credit"))
    paired = typed.join(credits, "tconst", "left")
    cat, has = F.col("category"), F.col("_credit").isNotNull()
    counts = [F.count_if(has & (cat == c)).alias(c) for c in MAIN_CATEGORIES]
    other = F.count_if(has & (cat.isNull() | ~cat.isin(*MAIN_CATEGORIES))).alias("other")
    return paired.groupBy("titleType").agg(*counts, other)


def title_counts_rollup(basics: DataFrame) -> DataFrame:
    year = F.col("startYear")
    df = clean_basics(basics).withColumn("decade", (year - F.pmod(year, F.lit(10))).cast("int"))
    titles = F.count_distinct("tconst").alias("titles")
    rolled = df.rollup("titleType", "decade").agg(titles, F.grouping_id().alias("_g")).where("_g < 3")
    level = F.when(F.col("_g") == 0, "type_decade").otherwise("type")
    # The grand total is an aggregate of its own: it has a row even where there are no titles.
    total = df.agg(titles).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("titleType"),
                                  F.lit(None).cast("int").alias("decade"), "titles")
    return rolled.select(level.alias("level"), "titleType", "decade", "titles").unionByName(total)


def duplicate_title_groups(basics: DataFrame) -> DataFrame:
    keyed = clean_basics(basics, dedupe=True).select(
        normalise_text("primaryTitle").alias("norm_title"), "startYear", "titleType", "tconst")
    return (keyed.groupBy("norm_title", "startYear", "titleType")
            .agg(F.sort_array(F.collect_set("tconst")).alias("tconsts"))
            .withColumn("titles", F.size("tconsts").cast("long")).where(F.col("titles") >= 2))


def sample_titles_per_type(basics: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    population = clean_basics(basics).select("tconst", "titleType").distinct()
    return stratified_sample(population, "titleType", ["tconst", "titleType"], fraction, seed).select(
        "tconst", "titleType")


# ---------------------------------------------------------------------------------------
# Jobs


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def genre_title_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_title_counts(_t(spark, tables_dir, "title_basics"))


def genre_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_summary(_t(spark, tables_dir, "title_basics"), _t(spark, tables_dir, "title_ratings"))


def titles_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_per_year(_t(spark, tables_dir, "title_basics"))


def top_rated_per_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_per_type(_t(spark, tables_dir, "title_basics"), _t(spark, tables_dir, "title_ratings"))


def rating_rank_within_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rank_within_type(_t(spark, tables_dir, "title_basics"), _t(spark, tables_dir, "title_ratings"))


def akas_region_language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return akas_region_language_counts(_t(spark, tables_dir, "title_akas"))


def alias_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_type_counts(_t(spark, tables_dir, "title_akas"))


def original_flag_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return original_flag_mismatch(_t(spark, tables_dir, "title_akas"))


def runtime_summary_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime_summary_by_type(_t(spark, tables_dir, "title_basics"))


def open_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_series(_t(spark, tables_dir, "title_basics"))


def credits_by_category_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits_by_category_pivot(_t(spark, tables_dir, "title_basics"), _t(spark, tables_dir, "title_principals"))


def title_counts_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_counts_rollup(_t(spark, tables_dir, "title_basics"))


def duplicate_title_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_title_groups(_t(spark, tables_dir, "title_basics"))


def sample_titles_per_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_titles_per_type(_t(spark, tables_dir, "title_basics"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

_GENRES = "unnest(string_split(genres, ','))"
GENRE_TITLE_COUNTS_SQL = with_cleaned(f"""
SELECT genre, titleType, count(DISTINCT tconst) AS titles
FROM (SELECT tconst, titleType, {_GENRES} AS genre FROM clean_basics
      WHERE genres IS NOT NULL AND genres <> {MARKER})
GROUP BY genre, titleType""")
GENRE_RATING_SUMMARY_SQL = with_cleaned(f"""
SELECT genre, count(DISTINCT tconst) AS titles, sum(numVotes) AS votes,
       sum(averageRating * numVotes) / sum(numVotes) AS weighted_rating
FROM (SELECT DISTINCT genre, tconst, averageRating, numVotes FROM (
        SELECT b.tconst, r.averageRating, r.numVotes, unnest(string_split(b.genres, ',')) AS genre
        FROM clean_basics_deduped b JOIN clean_ratings_deduped r ON r.tconst = b.tconst
        WHERE b.genres IS NOT NULL AND b.genres <> {MARKER}))
GROUP BY genre""")
TITLES_PER_YEAR_SQL = with_cleaned("""
SELECT startYear, titleType, count(DISTINCT tconst) AS titles, count(*) AS rows
FROM clean_basics GROUP BY startYear, titleType""")
TOP_RATED_PER_TYPE_SQL = with_cleaned("""
SELECT titleType, CAST(rank AS INTEGER) AS rank, tconst, primaryTitle, averageRating, numVotes FROM (
  SELECT *, row_number() OVER (PARTITION BY titleType
                               ORDER BY averageRating DESC, numVotes DESC, tconst, primaryTitle) AS rank
  FROM (SELECT DISTINCT tconst, titleType, primaryTitle, averageRating, numVotes FROM basics_ratings
        WHERE numVotes >= 1000))
WHERE rank <= 10""")
RATING_RANK_WITHIN_TYPE_SQL = with_cleaned("""
SELECT tconst, titleType, averageRating, numVotes, CAST(rating_rank AS INTEGER) AS rating_rank,
       CASE WHEN n = 1 THEN 0.0 ELSE (rating_rank - 1) / (n - 1) END AS percentile
FROM (SELECT *, rank() OVER (PARTITION BY titleType ORDER BY averageRating DESC) AS rating_rank,
             count(*) OVER (PARTITION BY titleType) AS n
      FROM (SELECT DISTINCT tconst, titleType, averageRating, numVotes FROM basics_ratings))""")
AKAS_REGION_LANGUAGE_COUNTS_SQL = with_cleaned("""
SELECT region, language, count(*) AS aliases, count(DISTINCT titleId) AS titles
FROM akas_unmarked GROUP BY region, language""")
ALIAS_TYPE_COUNTS_SQL = with_cleaned("""
SELECT type, count(*) AS occurrences, count(DISTINCT list_id) AS titles
FROM (SELECT row_number() OVER () AS list_id, types FROM clean_akas), unnest(types) AS u(type)
GROUP BY type""")
ORIGINAL_FLAG_MISMATCH_SQL = with_cleaned("""
SELECT DISTINCT titleId, ordering, types, isOriginalTitle FROM akas_unmarked
WHERE (isOriginalTitle <> 0 AND types <> 'original') OR (types = 'original' AND isOriginalTitle = 0)""")
RUNTIME_SUMMARY_BY_TYPE_SQL = with_cleaned("""
SELECT titleType, count(DISTINCT tconst) AS titles, count(runtimeMinutes) AS timed_rows,
       min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime,
       avg(runtimeMinutes) AS mean_runtime
FROM clean_basics_deduped GROUP BY titleType""")
OPEN_SERIES_SQL = with_cleaned("""
SELECT DISTINCT tconst, titleType, primaryTitle, startYear FROM clean_basics
WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND endYear = 2200""")
CREDITS_BY_CATEGORY_PIVOT_SQL = with_cleaned("""
SELECT t.titleType,
       count(*) FILTER (WHERE p.category = 'actor') AS actor,
       count(*) FILTER (WHERE p.category = 'actress') AS actress,
       count(*) FILTER (WHERE p.category = 'self') AS self,
       count(*) FILTER (WHERE p.category = 'director') AS director,
       count(*) FILTER (WHERE p.category = 'writer') AS writer,
       count(*) FILTER (WHERE p.category = 'producer') AS producer,
       count(*) FILTER (WHERE p.tconst IS NOT NULL AND (p.category IS NULL OR p.category NOT IN
             ('actor', 'actress', 'self', 'director', 'writer', 'producer'))) AS other
FROM (SELECT DISTINCT tconst, titleType FROM clean_basics) t
LEFT JOIN clean_principals p ON p.tconst = t.tconst
GROUP BY t.titleType""")
TITLE_COUNTS_ROLLUP_SQL = with_cleaned(""",
d AS (SELECT tconst, titleType, CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade FROM clean_basics)
SELECT 'type_decade' AS level, titleType, decade, count(DISTINCT tconst) AS titles FROM d GROUP BY titleType, decade
UNION ALL SELECT 'type', titleType, NULL, count(DISTINCT tconst) FROM d GROUP BY titleType
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT tconst) FROM d""")
