"""People and credits: cleaning person and credit records, and the reports built on them.

Credits are skewed: one host is credited on about a tenth of all rows.  Every per-person
aggregate here is a partial (map-side combined) aggregate or a distinct count that Spark
plans as aggregate-by-(person, title) first, so the hot person never lands whole in one
task before it has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalise_text, split_list
from marquee.operators.cleaning import distinct_rows, gather_by_key, sentinel_to_null
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.plans.sql_text import with_cleaned
from marquee.session import new_work_dir
from marquee.sources.parquet import publish
from marquee.sources.tables import read_table

CAST_CATEGORIES = ("actor", "actress", "self")


def clean_names(names: DataFrame) -> DataFrame:
    """Null markers to NULL, exact repeats collapsed, list columns split into arrays."""
    df = distinct_rows(sentinel_to_null(names))
    return df.select("nconst", "primaryName", "birthYear", "deathYear",
                     split_list("primaryProfession").alias("primaryProfession"),
                     split_list("knownForTitles").alias("knownForTitles"))


def clean_principals(principals: DataFrame) -> DataFrame:
    """Null markers to NULL and exact repeats collapsed; unknown titles and people kept.

    Few credits are repeats, so they are brought together by title before any task looks for
    them: none holds the distinct rows of a whole file split, and what is worked out for each
    title next needs no other shuffle.
    """
    return distinct_rows(gather_by_key(sentinel_to_null(principals), "tconst"))


def title_credits(principals: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """Credits of valid titles with the person's name (smallest distinct name if several)."""
    credits = clean_principals(principals).join(clean_basics(basics).select("tconst"), "tconst", "left_semi")
    person = clean_names(names).groupBy("nconst").agg(F.min("primaryName").alias("primaryName"))
    return credits.join(person, "nconst", "left").select(
        "tconst", "ordering", "nconst", "category", "job", "characters", "primaryName")


def person_credit_counts(principals: DataFrame) -> DataFrame:
    return (clean_principals(principals).groupBy("nconst", "category")
            .agg(F.count(F.lit(1)).alias("credits"), F.count_distinct("tconst").alias("titles")))


def person_filmography(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per person, sorted distinct titles and the span of valid start years among them."""
    pairs = principals.select("nconst", "tconst").distinct()
    years = clean_basics(basics).groupBy("tconst").agg(F.min("startYear").alias("_lo"),
                                                        F.max("startYear").alias("_hi"))
    return (pairs.join(years, "tconst", "left").groupBy("nconst")
            .agg(F.sort_array(F.collect_list("tconst")).alias("titles"),
                 F.count(F.lit(1)).alias("title_count"),
                 F.min("_lo").alias("first_year"), F.max("_hi").alias("last_year")))


def known_for_titles(names: DataFrame, basics: DataFrame) -> DataFrame:
    """One row per element of each person's known-for list, with whether it names a title."""
    listed = (clean_names(names).where(F.col("knownForTitles").isNotNull())
              .select("nconst", F.posexplode("knownForTitles").alias("_pos", "tconst"))
              .select("nconst", (F.col("_pos") + 1).cast("int").alias("position"), "tconst"))
    staged = basics.select("tconst").distinct().withColumn("_known", F.lit(True))
    return (listed.join(staged, "tconst", "left")
            .select("nconst", "position", "tconst", F.coalesce("_known", F.lit(False)).alias("is_title")))


def known_for_without_credit(names: DataFrame, basics: DataFrame, principals: DataFrame) -> DataFrame:
    known = known_for_titles(names, basics).where("is_title").select("nconst", "tconst").distinct()
    return known.join(principals.select("nconst", "tconst"), ["nconst", "tconst"], "left_anti")


def crew_size_per_title(principals: DataFrame) -> DataFrame:
    """Distinct people, cast and crew per credited title (a person may count as both)."""
    cat = F.col("category")
    credits = clean_principals(principals.select("tconst", "nconst", "category"))  # jobs and characters tell no people apart
    per_person = (credits.groupBy("tconst", "nconst")
                  .agg(F.max(F.coalesce(cat.isin(*CAST_CATEGORIES), F.lit(False)).cast("int")).alias("_cast"),
                       F.max((cat.isNotNull() & ~cat.isin(*CAST_CATEGORIES)).cast("int")).alias("_crew")))
    return per_person.groupBy("tconst").agg(F.count(F.lit(1)).alias("people"),
                                            F.sum("_cast").cast("long").alias("cast"),
                                            F.sum("_crew").cast("long").alias("crew"))


def top_credited_people(principals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most credited people; ties broken by id.  The top-k is a distributed
    take-ordered, and the total is a scalar subquery rather than a join."""
    credits = clean_principals(principals)
    per_person = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
    total = credits.agg(F.count(F.lit(1)).alias("total"))
    top = per_person.orderBy(F.col("credits").desc(), F.col("nconst").asc()).limit(k)
    order = Window.orderBy(F.col("credits").desc(), F.col("nconst").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "nconst", "credits",
                      (F.col("credits") / total.scalar()).alias("share"))


def people_per_profession(names: DataFrame) -> DataFrame:
    return (clean_names(names).where(F.col("primaryProfession").isNotNull())
            .select("nconst", F.explode("primaryProfession").alias("profession"))
            .groupBy("profession").agg(F.count_distinct("nconst").alias("people")))


def person_lifespan_check(names: DataFrame) -> DataFrame:
    return (clean_names(names)
            .where(F.col("birthYear").isNotNull() & F.col("deathYear").isNotNull()
                   & (F.col("deathYear") < F.col("birthYear")))
            .select("nconst", "primaryName", "birthYear", "deathYear").distinct())


def duplicate_person_names(names: DataFrame) -> DataFrame:
    """Normalised names held by two or more distinct person ids."""
    keyed = (clean_names(names).where(F.col("primaryName").isNotNull())
             .select(normalise_text("primaryName").alias("norm_name"), "nconst"))
    return (keyed.groupBy("norm_name").agg(F.sort_array(F.collect_set("nconst")).alias("nconsts"))
            .withColumn("people", F.size("nconsts").cast("long")).where(F.col("people") >= 2))


def director_rating_summary(principals: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director: rated valid titles directed, their votes and vote-weighted rating."""
    directed = (clean_principals(principals).where(F.col("category") == "director")
                .select("nconst", "tconst").distinct())
    rated = (clean_ratings(ratings, dedupe=True).join(clean_basics(basics).select("tconst"), "tconst", "left_semi")
             .select("tconst", "averageRating", "numVotes").distinct())
    joined = directed.join(rated, "tconst", "inner")
    return joined.groupBy("nconst").agg(
        F.count_distinct("tconst").alias("titles"),
        F.sum("numVotes").cast("long").alias("votes"),
        (F.sum(F.col("averageRating") * F.col("numVotes")) / F.sum("numVotes")).alias("weighted_rating"))


# ---------------------------------------------------------------------------------------
# Jobs


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def clean_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_names(_t(spark, tables_dir, "name_basics"))


def clean_principals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_principals(_t(spark, tables_dir, "title_principals"))


def title_credits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_credits(_t(spark, tables_dir, "title_principals"), _t(spark, tables_dir, "title_basics"),
                         _t(spark, tables_dir, "name_basics"))


def person_credit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_credit_counts(_t(spark, tables_dir, "title_principals"))


def person_filmography_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_filmography(_t(spark, tables_dir, "title_principals"), _t(spark, tables_dir, "title_basics"))


def known_for_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_for_titles(_t(spark, tables_dir, "name_basics"), _t(spark, tables_dir, "title_basics"))


def known_for_without_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_for_without_credit(_t(spark, tables_dir, "name_basics"), _t(spark, tables_dir, "title_basics"),
                                    _t(spark, tables_dir, "title_principals"))


def crew_size_per_title_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew_size_per_title(_t(spark, tables_dir, "title_principals"))


def top_credited_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_credited_people(_t(spark, tables_dir, "title_principals"))


def people_per_profession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_per_profession(_t(spark, tables_dir, "name_basics"))


def person_lifespan_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag implausible lifespans and write them to a quarantine table, returning its rows."""
    flagged = person_lifespan_check(_t(spark, tables_dir, "name_basics"))
    path = f"{new_work_dir(spark, 'person_lifespan_quarantine')}/person_lifespan_quarantine"
    publish(flagged, path)
    return spark.read.schema(flagged.schema).parquet(path)


def duplicate_person_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_person_names(_t(spark, tables_dir, "name_basics"))


def director_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return director_rating_summary(_t(spark, tables_dir, "title_principals"), _t(spark, tables_dir, "title_basics"),
                                   _t(spark, tables_dir, "title_ratings"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.

CLEAN_NAMES_SQL = with_cleaned("""
SELECT nconst, primaryName, birthYear, deathYear, string_split(primaryProfession, ',') AS primaryProfession,
       string_split(knownForTitles, ',') AS knownForTitles
FROM clean_names""")
CLEAN_PRINCIPALS_SQL = with_cleaned("SELECT * FROM clean_principals")
TITLE_CREDITS_SQL = with_cleaned("""
SELECT p.tconst, p.ordering, p.nconst, p.category, p.job, p.characters,
       (SELECT min(n.primaryName) FROM clean_names n WHERE n.nconst = p.nconst) AS primaryName
FROM clean_principals p WHERE p.tconst IN (SELECT tconst FROM clean_basics)""")
PERSON_CREDIT_COUNTS_SQL = with_cleaned("""
SELECT nconst, category, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM clean_principals GROUP BY nconst, category""")
PERSON_FILMOGRAPHY_SQL = with_cleaned("""
SELECT p.nconst, list_sort(list(DISTINCT p.tconst)) AS titles, count(DISTINCT p.tconst) AS title_count,
       min(b.startYear) AS first_year, max(b.startYear) AS last_year
FROM (SELECT DISTINCT nconst, tconst FROM title_principals) p
LEFT JOIN clean_basics b ON b.tconst = p.tconst
GROUP BY p.nconst""")
_KNOWN_FOR = """
known AS (
  SELECT n.nconst, CAST(u.pos AS INTEGER) AS position, u.tconst,
         u.tconst IN (SELECT tconst FROM title_basics) AS is_title
  FROM clean_names n,
       LATERAL (SELECT generate_subscripts(string_split(n.knownForTitles, ','), 1) AS pos,
                       unnest(string_split(n.knownForTitles, ',')) AS tconst) u
  WHERE n.knownForTitles IS NOT NULL)"""
KNOWN_FOR_TITLES_SQL = with_cleaned(f", {_KNOWN_FOR.strip()}\nSELECT nconst, position, tconst, is_title FROM known")
KNOWN_FOR_WITHOUT_CREDIT_SQL = with_cleaned(f""", {_KNOWN_FOR.strip()}
SELECT DISTINCT k.nconst, k.tconst FROM known k
WHERE k.is_title AND NOT EXISTS (
  SELECT 1 FROM title_principals p WHERE p.tconst = k.tconst AND p.nconst = k.nconst)""")
CREW_SIZE_PER_TITLE_SQL = with_cleaned("""
SELECT tconst, count(DISTINCT nconst) AS people,
       count(DISTINCT CASE WHEN category IN ('actor', 'actress', 'self') THEN nconst END) AS "cast",
       count(DISTINCT CASE WHEN category IS NOT NULL AND category NOT IN ('actor', 'actress', 'self')
                           THEN nconst END) AS crew
FROM clean_principals GROUP BY tconst""")
TOP_CREDITED_PEOPLE_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY credits DESC, nconst) AS INTEGER) AS rank, nconst, credits,
       credits / (SELECT count(*) FROM clean_principals) AS share
FROM (SELECT nconst, count(*) AS credits FROM clean_principals GROUP BY nconst)
ORDER BY credits DESC, nconst LIMIT 20""")
PEOPLE_PER_PROFESSION_SQL = with_cleaned("""
SELECT profession, count(DISTINCT nconst) AS people
FROM (SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession
      FROM clean_names WHERE primaryProfession IS NOT NULL)
GROUP BY profession""")
PERSON_LIFESPAN_CHECK_SQL = with_cleaned("""
SELECT DISTINCT nconst, primaryName, birthYear, deathYear FROM clean_names
WHERE birthYear IS NOT NULL AND deathYear IS NOT NULL AND deathYear < birthYear""")
DIRECTOR_RATING_SUMMARY_SQL = with_cleaned("""
SELECT d.nconst, count(DISTINCT d.tconst) AS titles, sum(r.numVotes) AS votes,
       sum(r.averageRating * r.numVotes) / sum(r.numVotes) AS weighted_rating
FROM (SELECT DISTINCT nconst, tconst FROM clean_principals WHERE category = 'director') d
JOIN (SELECT DISTINCT tconst, averageRating, numVotes FROM clean_ratings_deduped
      WHERE tconst IN (SELECT tconst FROM clean_basics)) r ON r.tconst = d.tconst
GROUP BY d.nconst""")
